"""Ingest raw lines into the clean sales and commune prices datasets."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.cleaning import (
    select_valid_sales,
    validate_sales,
    get_rejected_lines,
    summarise_sales,
)
from arpent.operators.lines import select_lines
from arpent.operators.prices import commune_prices
from arpent.plans.merge import SalesLedger
from arpent.reports.cleaning import cleaning_funnel
from arpent.reports.prices import price_summary, top_expensive_communes
from arpent.rules import DEFAULT_RULES, CleaningRules, parse_departments
from arpent.scratch import drop_materialized, materialize
from arpent.session import SMALL_SPLIT_SETTINGS, run_concurrently, sizes_at_most
from arpent.sources.datasets import Store
from arpent.sources.partitioned import Dataset, Partition
from arpent.sources.transactions import read_transactions

logger = logging.getLogger(__name__)

_DEPARTMENT_CODE_PATTERN = r"\A[0-9AB]{1,3}\z"


class Coverage(NamedTuple):
    """The departments a job recomputed, and those requested but skipped for lack of input.

    ``delivered`` holds the input's (department, year) pairs as strings. ``emptied`` departments
    had input but no clean sales, and are cleared for the requested ``years`` (default: all).
    """

    departments: list[str]
    skipped: list[str]
    delivered: Sequence[Partition] = ()
    emptied: Sequence[str] = ()
    years: Sequence[str] | None = None

    def partitions(self, dataset: Dataset) -> set[Partition]:
        """Return the recomputed partitions of ``dataset``, including those with no output rows."""
        if "annee" not in dataset.partition_by:
            return {(department,) for department in self.departments}
        cleared = {
            (department, year)
            for department, year in (dataset.partitions() if self.emptied else ())
            if department in self.emptied and (self.years is None or year in self.years)
        }
        return cleared | set(map(tuple, self.delivered))


def ingest(
    lines: DataFrame,
    store: Store,
    departments: str | Iterable[str] | None = None,
    years: Collection[int] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> Coverage:
    """Clean the lines of the given departments and years (default: all) and write the results.

    Each (department, year) partition with input is overwritten, even if the result is empty. A
    department with no valid sales is cleared for all requested years. Other partitions are
    unchanged. One input scan feeds both datasets and the reports ``cleaning_funnel``,
    ``price_summary`` and ``top_expensive_communes``.
    """
    requested = parse_departments(departments)
    lines = select_lines(lines, requested, years)
    with sizes_at_most(store.spark, SMALL_SPLIT_SETTINGS):
        materialized = materialize(validate_sales(summarise_sales(lines, rules), rules))
    validated = materialized.filter("departement IS NOT NULL")
    sales = select_valid_sales(validated)
    coverage = _compute_coverage(validated, store, requested or [], years)
    if coverage.skipped:
        logger.warning(
            "Skipped departments without lines: %s", ", ".join(coverage.skipped)
        )

    def write_prices() -> None:
        prices = materialize(commune_prices(sales, stored=True))
        store.prices.replace(prices, coverage.partitions(store.prices))
        store.write_report("top_expensive_communes", top_expensive_communes(prices))

    run_concurrently(
        store.spark,
        lambda: store.clean_sales.replace(
            sales, coverage.partitions(store.clean_sales)
        ),
        write_prices,
        lambda: store.write_report("cleaning_funnel", cleaning_funnel(validated)),
        lambda: store.write_report("price_summary", price_summary(sales, stored=True)),
    )
    drop_materialized(materialized)
    if (ledger := SalesLedger(store, rules)).summaries.exists():
        ledger.follow_rerun(lines, coverage.partitions(ledger.summaries))
    return coverage


def read_input_files(
    paths: str | Sequence[str],
    store: Store,
    years: Collection[int] | None = None,
    stated_year: int | None = None,
) -> DataFrame:
    """Read lines from the input files and list rejected files in the ``refused_files`` report."""
    batch = read_transactions(store.spark, paths, years, stated_year)
    store.write_report("refused_files", batch.refused)
    return batch.lines


def ingest_files(
    paths: str | Sequence[str],
    store: Store,
    departments: str | Iterable[str] | None = None,
    years: Collection[int] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    stated_year: int | None = None,
) -> Coverage:
    """Run :func:`ingest` on pipe-delimited files, inferring each file's year from its name.

    If given, ``stated_year`` applies to all files and overrides ``years``.
    """
    lines = read_input_files(paths, store, years, stated_year)
    return ingest(
        lines,
        store,
        departments,
        years if stated_year is None else [stated_year],
        rules,
    )


def quarantine(
    lines: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the full rejected lines and their reasons to the store's ``quarantine`` directory.

    Returns the rows read back from that directory.
    """
    rejected = get_rejected_lines(lines, rules)
    path = f"{store.root}/quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(rejected.schema).parquet(path)


def _compute_coverage(
    validated: DataFrame,
    store: Store,
    requested: Sequence[str],
    years: Collection[int] | None,
) -> Coverage:
    """Compute the coverage of validated sales. The collected result does not grow with row count.

    Malformed lines may have arbitrary text as their department. A value that is not a valid code,
    was not requested, has no clean sales and was never stored has nothing to overwrite, so is ignored.
    """
    known_codes = [
        *requested,
        *(department for department, _ in store.clean_sales.partitions()),
    ]
    department = F.col("departement")
    is_clean = F.col("reason").isNull()
    partition_stats = (
        validated.filter(
            is_clean
            | department.rlike(_DEPARTMENT_CODE_PATTERN)
            | department.isin(set(known_codes))
        )
        .groupBy(department, F.col("annee").cast("string"))
        .agg(F.max(is_clean))
        .collect()
    )
    covered = {code for code, _, _ in partition_stats}
    return Coverage(
        departments=sorted(covered),
        skipped=sorted(set(requested) - covered),
        delivered=sorted(((code, year) for code, year, _ in partition_stats), key=str),
        emptied=sorted(
            covered - {code for code, _, has_sales in partition_stats if has_sales}
        ),
        years=None if years is None else sorted(map(str, years)),
    )
