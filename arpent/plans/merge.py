"""Idempotent merges of late-arriving lines and revised incomes into stored results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators import cleaning
from arpent.operators.changes import join_versions, append_inserts
from arpent.operators.incomes import commune_incomes
from arpent.operators.lines import with_commune_code, filter_valid_department_and_value
from arpent.operators.membership import KeySet
from arpent.operators.prices import commune_prices
from arpent.rules import DEFAULT_RULES, CleaningRules
from arpent.scratch import broadcast_if_small, drop_materialized, materialize
from arpent.session import SMALL_SPLIT_SETTINGS, run_concurrently, sizes_at_most
from arpent.sources.amendments import MergeOnReadDataset
from arpent.sources.datasets import Store
from arpent.sources.partitioned import Partition

# Maximum values per column in a pushed-down IN filter. Exceeding it only reduces pruning.
MAX_PUSHED_VALUES = 1000

# Line numbering restarts for each source, so order by source first.
_ORDER = ("origin", "src_order")
_YEARLY_FILES = ""
_COMMUNE = ("departement", "code_commune")

_PREMISES = (
    "struct<type_local:string,surface:double,nombre_pieces_principales:string,"
    "no_voie:string,voie:string>"
)
_SUMMARIES = f"""
    valeur double, date_mutation string, code_commune_dvf string, departement string,
    no_disposition string, annee int, nature_mutation string,
    least_dwelling struct<premises:{_PREMISES},origin:string,src_order:bigint,commune:string>,
    greatest_dwelling {_PREMISES}, has_other boolean, code_commune string
"""


class SalesLedger:
    """Incrementally maintains a store's clean sales and commune prices.

    A late-arriving line can make a rejected sale valid or invalidate a clean one, so the ledger
    also stores a summary of every sale, partitioned by department and year and sorted by commune.
    Each batch reads only the summaries of its own communes and writes only the changed rows.
    """

    def __init__(self, store: Store, rules: CleaningRules = DEFAULT_RULES) -> None:
        self.spark = store.spark
        self.rules = rules
        self.sales = store.clean_sales
        self.prices = store.prices
        layout = self.sales.partition_by, ["code_commune", "least_dwelling.src_order"]
        base_dataset = store.dataset("sale_summaries", _SUMMARIES, *layout)
        self.summaries = MergeOnReadDataset.over(base_dataset, cleaning.SALE_KEY)

    def load(self, lines: DataFrame) -> None:
        """Rebuild the ledger from the yearly files, whose lines sort before all later batches."""
        with sizes_at_most(self.spark, SMALL_SPLIT_SETTINGS):
            self.summaries.reset(self._summarise(lines, _YEARLY_FILES))
            sales = self._accepted(self.summaries.read())
            run_concurrently(
                self.spark,
                lambda: self.sales.reset(sales, arranged=True),
                lambda: self.prices.reset(commune_prices(sales, order=_ORDER)),
            )

    def open(self) -> None:
        """Open the existing ledger, or create an empty one if the store has no sales yet."""
        if self.summaries.exists():
            return
        if self.sales.exists():
            raise FileExistsError(
                f"The sales at {self.sales.path} were stored without a ledger"
            )
        self.summaries.clear()

    def follow_rerun(self, lines: DataFrame, scope: Collection[Partition]) -> None:
        """Overwrite the summaries of the partitions that a batch job rebuilt from ``lines``."""
        summaries = materialize(self._summarise(lines, _YEARLY_FILES))
        self.summaries.replace(summaries, scope)
        drop_materialized(summaries)

    def record(self, lines: DataFrame, origin: Column | str = "feed") -> None:
        """Revalidate the sales affected by ``lines``, and update them and their commune prices.

        The lines sort after those with a lower ``origin``.
        """
        if not self.summaries.exists():
            raise FileNotFoundError(
                f"No earlier sales at {self.summaries.path}: load them first"
            )
        changes = self._changed_summaries(self._summarise(lines, origin))
        if changes.isEmpty():
            return
        old, new = (
            changes.filter(f"{v} IS NOT NULL").select(f"{v}.*") for v in ("old", "new")
        )
        sales = self._changed_sales(changes)
        upserts = sales.filter("new IS NOT NULL").select("new.*")
        run_concurrently(
            self.spark,
            lambda: self.sales.amend(
                upserts, sales.filter("new IS NULL").select(*self.sales.key)
            ),
            lambda: self._reprice(
                with_commune_code(sales).select(*_COMMUNE).dropna(), old, new
            ),
        )
        # Write the summaries last, so a retry after an earlier failure detects the same changes.
        self.summaries.amend(new)
        self.summaries.settle_if_outgrown()

    def merge(self, lines: DataFrame, origin: Column | str = "feed") -> DataFrame:
        """Record ``lines``, then compact all pending changes into the sales and prices base files.

        Returns every sale that is clean before or after the merge, with its ``outcome``:
        ``inserted``, ``deleted`` or ``kept``.
        """
        self.record(lines, origin)
        changes, _ = run_concurrently(self.spark, self.sales.settle, self.prices.settle)
        inserted = changes.filter("old IS NULL").selectExpr(
            "new.*", "'inserted' AS outcome"
        )
        deleted = changes.filter("new IS NULL").selectExpr(
            "old.*", "'deleted' AS outcome"
        )
        retained = KeySet(inserted, self.sales.key).others(self.sales.read())
        return (
            retained.withColumn("outcome", F.lit("kept"))
            .unionByName(inserted)
            .unionByName(deleted)
        )

    def _summarise(self, lines: DataFrame, origin: Column | str) -> DataFrame:
        relevant_lines = cleaning.filter_relevant_lines(lines, self.rules).withColumn(
            "origin", F.lit(origin)
        )
        summaries = with_commune_code(
            cleaning.summarise_sales(relevant_lines, self.rules, _ORDER)
        )
        return filter_valid_department_and_value(summaries).select(
            self.summaries.columns
        )

    def _accepted(self, summaries: DataFrame) -> DataFrame:
        return cleaning.select_valid_sales(
            cleaning.validate_sales(summaries, self.rules), ["origin"]
        )

    def _changed_summaries(self, incoming: DataFrame) -> DataFrame:
        """Return the ``old`` and ``new`` summary of each sale changed by ``incoming``."""
        incoming = materialize(incoming, self.spark)
        scan_filter = self._around(incoming, self.summaries.partition_by)
        existing = materialize(self.summaries.read_matching(incoming, scan_filter))
        existing_keys = KeySet(existing, cleaning.SALE_KEY)
        partials = existing.union(existing_keys.matching(incoming)).withColumn(
            "n_lines", F.lit(0)
        )
        merged = with_commune_code(cleaning.merge_summaries(partials))
        updates = join_versions(existing, merged, cleaning.SALE_KEY).filter(
            "NOT old <=> new"
        )
        return materialize(
            append_inserts(updates, existing_keys.others(incoming), cleaning.SALE_KEY)
        )

    def _changed_sales(self, changes: DataFrame) -> DataFrame:
        """Return the ``old`` and ``new`` row of each clean sale altered by the summary changes."""
        updates = changes.filter("old IS NOT NULL")
        inserts = changes.filter("old IS NULL")
        old, new = (self._accepted(updates.select(f"{v}.*")) for v in ("old", "new"))
        sale_changes = join_versions(old, new, self.sales.key).filter("NOT old <=> new")
        inserted_sales = self._accepted(inserts.select("new.*"))
        return materialize(append_inserts(sale_changes, inserted_sales, self.sales.key))

    @staticmethod
    def _around(rows: DataFrame, partition_columns: tuple[str, ...]) -> Column:
        """Build a pushdown predicate covering all communes and partition values in ``rows``."""
        predicate = F.lit(True)
        for column in (*partition_columns, "code_commune"):
            values = [
                row[0]
                for row in rows.select(column).distinct().take(MAX_PUSHED_VALUES + 1)
            ]
            if len(values) <= MAX_PUSHED_VALUES:
                in_filter = F.col(column).isin(
                    [value for value in values if value is not None]
                )
                predicate &= (
                    in_filter | F.col(column).isNull() if None in values else in_filter
                )
        return predicate

    def _reprice(self, communes: DataFrame, old: DataFrame, new: DataFrame) -> None:
        """Recompute prices for ``communes`` only. Exact medians require all of their sales."""
        communes = materialize(communes.distinct())
        unchanged = self.summaries.read_others(
            old, self._around(communes, ("departement",))
        )
        current = unchanged.union(new).join(
            broadcast_if_small(communes), list(_COMMUNE), "semi"
        )
        dwelling_types = F.explode(F.lit(list(self.rules.dwelling_types)))
        prices = commune_prices(self._accepted(current), order=_ORDER)
        self.prices.amend(
            prices, withdrawn=communes.withColumn("type_local", dwelling_types)
        )


class IncomeDimension:
    """Income dimension with one row per commune code, partitioned by the code's first character."""

    _KEY = ("code_commune_insee", "initial")

    def __init__(self, store: Store) -> None:
        base_dataset = store.dataset(
            "incomes", f"{schemas.INCOMES}, initial string", ["initial"]
        )
        self._incomes = MergeOnReadDataset.over(base_dataset, self._KEY)

    def read(self) -> DataFrame:
        """Return the current rows of the dimension."""
        return self._incomes.read().drop("initial")

    def load(self, indicators: DataFrame) -> None:
        """Overwrite the dimension with the communes in ``indicators``."""
        self._incomes.reset(self._rows_of(indicators))

    def upsert(self, indicators: DataFrame) -> DataFrame:
        """Insert or update the communes in ``indicators`` without deleting any rows.

        Returns every stored row with its ``previous_revenu`` and its ``outcome``: ``inserted``,
        ``updated``, ``unchanged``, or ``retained`` if it is absent from ``indicators``.
        """
        incoming = materialize(self._rows_of(indicators))
        self._incomes.amend(incoming)
        changes = self._incomes.settle()
        return (
            self._incomes.read()
            .join(changes, list(self._KEY), "left")
            .join(
                incoming.selectExpr(*self._KEY, "true AS listed"),
                list(self._KEY),
                "left",
            )
            .selectExpr(
                *schemas.parse_schema(schemas.INCOMES),
                "if(new IS NULL, revenu_median, old.revenu_median) AS previous_revenu",
                """CASE WHEN listed IS NULL THEN 'retained' WHEN new IS NULL THEN 'unchanged'
                        WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS outcome""",
            )
        )

    @staticmethod
    def _rows_of(indicators: DataFrame) -> DataFrame:
        incomes = commune_incomes(indicators).filter("code_commune_insee IS NOT NULL")
        return incomes.selectExpr("*", "left(code_commune_insee, 1) AS initial")
