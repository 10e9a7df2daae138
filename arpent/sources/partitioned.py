"""Partitioned Parquet datasets with partition-level overwrites."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.sources import filesystem
from arpent.sources.tables import create_small_table

# The values of a dataset's partition columns, as strings.
Partition = tuple[str | None, ...]

# The directory name Spark uses for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Dataset:
    """A Parquet dataset with Hive-style partitioning on the ``partition_by`` columns.

    ``sort_by`` sorts rows within a partition and allows multiple tasks to write a large
    partition in parallel. Without it, each partition is written as a single file.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return list(schemas.parse_schema(self.schema))

    def exists(self) -> bool:
        """Return whether the dataset has been written, even if it is empty."""
        return filesystem.exists(self.spark, self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. A missing dataset is read as empty.

        The explicit schema prevents partition type inference, which would turn ``06`` into 6.
        """
        if not self.exists():
            return create_small_table(self.spark, [], self.schema)
        df = self._read_folder(self.path)
        return df if partitions is None else df.filter(self.within(partitions))

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in ``partitions`` and allows partition pruning."""
        column_exprs = [f"coalesce(string({name}), '')" for name in self.partition_by]
        keys = [
            "/".join(value or "" for value in partition) for partition in partitions
        ]
        # A single SQL expression takes only one JVM call, and hex literals need no escaping.
        key_literals = ", ".join(f"X'{key.encode().hex()}'" for key in keys)
        key_expr = f"binary(concat_ws('/', {', '.join(column_exprs)}))"
        return F.expr(f"{key_expr} IN ({key_literals})" if keys else "false")

    def partitions(self) -> set[Partition]:
        """Return the existing partitions, including truncated ones."""
        return set(self._folders())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        values_df = df.selectExpr(
            *[f"string({name})" for name in self.partition_by]
        ).distinct()
        return {tuple(row) for row in values_df.collect()}

    def write(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, writing one file per task and partition."""
        writer = df.selectExpr(*self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        # Append on the first write to avoid staging and renaming each partition directory.
        mode = "overwrite" if self.exists() else "append"
        writer.parquet(self.path, mode=mode, partitionBy=list(self.partition_by))

    def replace(self, df: DataFrame, scope: Collection[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df``, repartitioning to size the output files.

        ``scope`` lists all recomputed partitions. Those with no rows in ``df`` are truncated,
        which Spark's dynamic partition overwrite does not do. Finding them evaluates ``df`` a
        second time, but only if a partition in ``scope`` already existed.
        """
        if self.sort_by:
            rebalanced_df = df.hint("rebalance", *self.partition_by)
            output_df = rebalanced_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        else:
            output_df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        stale_partitions = self.partitions() & set(scope) if scope else set()
        self.write(output_df)
        self._empty_unfilled(df, stale_partitions)

    def clear(self) -> None:
        """Truncate the entire dataset."""
        empty_df = create_small_table(self.spark, [], self.schema)
        writer = empty_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))

    def copy_from(self, source: Dataset, partitions: Collection[Partition]) -> None:
        """Overwrite the given partitions with those of ``source``, without a shuffle."""
        self.replace_arranged(source.read(partitions), partitions)

    def replace_arranged(self, df: DataFrame, scope: Collection[Partition]) -> None:
        """Like :meth:`replace` without the shuffle, for input with the same file layout."""
        stale_partitions = self.partitions() & set(scope)
        self.write(df)
        self._empty_unfilled(df, stale_partitions)

    def rewrite(self, df: DataFrame, scope: Collection[Partition]) -> None:
        """Like :meth:`replace`, for data derived from the partitions being overwritten.

        A crash during the directory swap would cause permanent data loss, so the rows are first
        staged alongside the data, where :meth:`recover` can pick them up.
        """
        df.selectExpr(*self.columns).write.mode("overwrite").parquet(self._pending_rows)
        filesystem.write_json(self.spark, self._pending_scope, list(scope))
        self.recover()

    def recover(self) -> None:
        """Complete a pending :meth:`rewrite`, if there is one."""
        if scope := filesystem.read_json(self.spark, self._pending_scope):
            self.replace(
                self._read_folder(self._pending_rows), [tuple(part) for part in scope]
            )
            filesystem.write_json(self.spark, self._pending_scope, [])
            self._empty(self._pending_rows)

    def read_recovered(self) -> DataFrame:
        """Read the dataset as if any pending :meth:`rewrite` had completed."""
        if not (scope := filesystem.read_json(self.spark, self._pending_scope)):
            return self.read()
        return (
            self.read()
            .filter(~self.within(scope))
            .union(self._read_folder(self._pending_rows))
        )

    @property
    def _pending_rows(self) -> str:
        return f"{self.path}/_pending/rows"

    @property
    def _pending_scope(self) -> str:
        return f"{self.path}/_pending/scope.json"

    def _folders(self) -> dict[Partition, str]:
        levels = [f"{name}=*" for name in self.partition_by]
        pattern = "/".join([filesystem.escape_glob(self.path), *levels])
        paths = {}
        for path in filesystem.glob_paths(self.spark, pattern):
            values = [
                segment.split("=", 1)[1] for segment in path.split("/")[-len(levels) :]
            ]
            paths[
                tuple(
                    None if v == _NULL_PARTITION_VALUE else unquote(v) for v in values
                )
            ] = path
        return paths

    def _read_folder(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("ignoreCorruptFiles", False)
        return reader.parquet(filesystem.escape_glob(path)).selectExpr(*self.columns)

    def _empty_unfilled(self, df: DataFrame, scope: Collection[Partition]) -> None:
        to_truncate = set(scope) - self.partitions_of(df) if scope else set()
        if to_truncate:
            partition_paths = self._folders()
            for partition in to_truncate & partition_paths.keys():
                self._empty(partition_paths[partition])

    def _empty(self, path: str) -> None:
        """Truncate ``path``, leaving a zero-row file so that publishing also truncates its copy."""
        empty_df = create_small_table(self.spark, [], self.schema).drop(
            *self.partition_by
        )
        empty_df.write.mode("overwrite").parquet(path)
