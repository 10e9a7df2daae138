"""Row-level upserts and deletes on a stored dataset, using merge-on-read.

Late-arriving records touch nearly every partition, so rewriting partitions for each small batch
would cost as much as a full rewrite. Instead, each batch is appended to a change log next to the
data, at a cost proportional to its size. Reads merge the log with the base data until compaction.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.changes import join_versions
from arpent.operators.membership import KeySet
from arpent.scratch import materialize
from arpent.sources import filesystem
from arpent.sources.partitioned import Dataset, Partition

# Below this size, the log is cheap to read and not worth compacting.
MIN_LOG_BYTES = 4 * 2**20

# Sentinel entry numbers that sort before and after every log entry.
_BEFORE_ALL, _AFTER_ALL = 0, 2**63 - 1


@dataclass(frozen=True)
class MergeOnReadDataset(Dataset):
    """A single-writer dataset with a unique ``key``, which must include the partition columns."""

    key: tuple[str, ...] = ()

    @classmethod
    def over(cls, base: Dataset, key: Sequence[str]) -> MergeOnReadDataset:
        """Wrap ``base`` to support row-level upserts and deletes by ``key``."""
        return cls(**vars(base), key=tuple(key))

    @property
    def base(self) -> Dataset:
        """The base data without the change log, as a plain Parquet reader sees it."""
        return Dataset(
            self.spark, self.path, self.schema, self.partition_by, self.sort_by
        )

    def amend(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Upsert ``rows``, and delete the ``withdrawn`` keys that are not also in ``rows``.

        The latest log entry for each key takes precedence, so retrying a batch is idempotent.
        """
        self.base.recover()
        entries = rows.withColumn("present", F.lit(True))
        if withdrawn is not None:
            tombstones = withdrawn.withColumn("present", F.lit(False))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        log = self._log(self._generation())
        last_entry = max((int(entry) for (entry,) in log.partitions()), default=0)
        log.write(entries.hint("rebalance").withColumn("entry", F.lit(last_entry + 1)))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the dataset, or only the given partitions, with all pending changes applied."""
        predicate = F.lit(True) if partitions is None else self.within(partitions)
        stored = self.base.read_recovered().filter(predicate)
        pending = self._pending()
        return (
            stored
            if pending is None
            else self._overlaid(stored, pending.filter(predicate))
        )

    def read_matching(self, keys: DataFrame, predicate: Column) -> DataFrame:
        """Read current rows matching ``predicate`` whose key is in the materialized ``keys``."""
        key_set = KeySet(keys, self.key)
        stored = self.base.read_recovered().filter(predicate)
        pending = self._pending()
        if pending is None:
            return key_set.matching(stored)
        baseline = stored.withColumns(
            {"present": F.lit(True), "entry": F.lit(_BEFORE_ALL)}
        )
        return self._latest_rows(
            key_set.matching(baseline.unionByName(pending))
        ).filter(predicate)

    def read_others(self, keys: DataFrame, predicate: Column) -> DataFrame:
        """Read current rows matching ``predicate``, anti-joined with the materialized ``keys``."""
        stored = self.base.read_recovered().filter(predicate)
        pending = self._pending()
        if pending is None:
            return KeySet(keys, self.key).others(stored)
        tombstones = keys.selectExpr(
            *self.key, "false AS present", f"{_AFTER_ALL} AS entry"
        )
        entries = pending.unionByName(tombstones, allowMissingColumns=True)
        return self._overlaid(stored, entries).filter(predicate)

    def partitions(self) -> set[Partition]:
        """Return all partitions, including those that exist only in the change log."""
        pending = self._pending()
        return self.base.partitions() | (
            set() if pending is None else self.partitions_of(pending)
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite whole partitions, compacting first so stale log entries do not override them."""
        self._settle_pending()
        self.base.write(rows)

    def settle(self) -> DataFrame:
        """Compact the log into the base data, making its changes visible to any Parquet reader.

        Only partitions with rows that actually change are rewritten. Returns the changed rows as
        pairs of ``old`` and ``new``.
        """
        self.base.recover()
        stored = self.base.read()
        pending = self._pending()
        if pending is None:
            return join_versions(stored.limit(0), stored.limit(0), self.key)

        candidates = stored.filter(self.base.within(self.base.partitions_of(pending)))
        superseded = KeySet(pending, self.key).matching(candidates)
        version_pairs = join_versions(superseded, self._latest_rows(pending), self.key)
        changes = materialize(version_pairs.filter("NOT old <=> new"))
        if changed_partitions := self.base.partitions_of(changes):
            partition_rows = stored.filter(self.base.within(changed_partitions))
            upserts = changes.filter("new IS NOT NULL").selectExpr("new.*")
            unchanged = KeySet(changes.filter("old IS NOT NULL"), self.key).others(
                partition_rows
            )
            self.base.rewrite(unchanged.unionByName(upserts), changed_partitions)
        self._start_new_log()
        return changes

    def settle_if_outgrown(self) -> None:
        """Compact once the log is larger than the base data, which amortizes the rewrite cost."""
        log_size = filesystem.total_bytes(self.spark, self._logs)
        if log_size > MIN_LOG_BYTES and 2 * log_size > filesystem.total_bytes(
            self.spark, self.path
        ):
            self.settle()

    def reset(self, rows: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire dataset with ``rows``, discarding any pending changes.

        Set ``arranged`` to skip the shuffle when the rows come from files with the same layout.
        """
        self.base.recover()
        self._start_new_log()
        replace = self.base.replace_arranged if arranged else self.base.replace
        replace(rows, self.base.partitions())

    @property
    def _logs(self) -> str:
        return f"{self.path}/_amendments"

    def _settle_pending(self) -> None:
        if self._log(self._generation()).partitions():
            self.settle()

    def _generation(self) -> int:
        """Return the active log generation, which is the highest-numbered log folder."""
        folders = filesystem.glob_paths(
            self.spark, f"{filesystem.escape_glob(self._logs)}/*"
        )
        return max((int(folder.rsplit("/", 1)[1]) for folder in folders), default=0)

    def _log(self, generation: int) -> Dataset:
        schema = f"{self.base.schema}, present boolean, entry bigint"
        return Dataset(self.spark, f"{self._logs}/{generation}", schema, ("entry",))

    def _start_new_log(self) -> None:
        """Rotate the log before clearing it, as a partially deleted log would restore stale rows."""
        generation = self._generation()
        if self._log(generation).partitions():
            filesystem.make_folder(self.spark, self._log(generation + 1).path)
            self._log(generation).clear()

    def _pending(self) -> DataFrame | None:
        log = self._log(self._generation())
        return log.read() if log.partitions() else None

    def _overlaid(self, stored: DataFrame, entries: DataFrame) -> DataFrame:
        return (
            KeySet(entries, self.key)
            .others(stored)
            .unionByName(self._latest_rows(entries))
        )

    def _latest_rows(self, entries: DataFrame) -> DataFrame:
        non_key_cols = ", ".join(
            name for name in self.base.columns if name not in self.key
        )
        return (
            entries.groupBy(*self.key)
            .agg(F.expr(f"max(struct(entry, present, {non_key_cols})) AS latest"))
            .filter("latest.present")
            .selectExpr(*self.key, "latest.*")
            .selectExpr(*self.base.columns)
        )
