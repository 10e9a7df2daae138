"""Reconciliation of the data lake against the working directory it is published from."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent import schemas
from arpent.scratch import materialize, stored_bytes
from arpent.session import run_concurrently
from arpent.sources.datasets import Store

# Relative tolerance, well above the floating-point error caused by summation order.
TOLERANCE = 1e-9

# Target Parquet input size per comparison task, regardless of dataset size.
BYTES_PER_TASK = 16 * 2**20

_STATUS_SQL = """
    CASE WHEN n_lake = 0 THEN 'missing' WHEN n_working = 0 THEN 'orphaned'
         WHEN n_unpublished + n_outdated > 0 THEN 'stale' ELSE 'current' END AS status
"""


def reconcile(work: Store, lake: Store) -> DataFrame:
    """Return each store's total and unmatched row counts per dataset, department and year.

    Rows match if all columns except ``src_order`` are equal, with doubles compared within
    ``TOLERANCE``. The ``status`` of the lake's copy is ``missing``, ``orphaned``, ``stale`` or
    ``current``. Neither store is modified.
    """
    audits = [
        partial(_reconcile_dataset, work, lake, name) for name in work.processed()
    ]
    return reduce(DataFrame.union, run_concurrently(work.spark, *audits)).selectExpr(
        "*", _STATUS_SQL
    )


def _reconcile_dataset(work: Store, lake: Store, name: str) -> DataFrame:
    work_dataset = work.processed()[name]
    lake_dataset = lake.processed()[name]
    dtypes = schemas.parse_schema(work_dataset.schema)
    double_columns = [column for column, dtype in dtypes.items() if dtype == "double"]
    key_columns = [
        column for column in dtypes if column not in (*double_columns, "src_order")
    ]

    # A single aggregation finds the exact matches, which account for nearly all rows.
    combined = (
        work_dataset.read()
        .selectExpr("*", "true AS own")
        .union(lake_dataset.read().selectExpr("*", "false"))
    )
    # Matching rows start in different partitions, so map-side aggregation would only waste memory.
    num_partitions = max(
        stored_bytes(combined) // BYTES_PER_TASK,
        work.spark.sparkContext.defaultParallelism,
    )
    repartitioned = combined.repartition(num_partitions, *key_columns, *double_columns)
    row_counts = materialize(
        repartitioned.groupBy(*key_columns, *double_columns).agg(
            F.expr("count_if(own) AS n_working"), F.expr("count_if(NOT own) AS n_lake")
        )
    )
    unmatched = _find_unmatched_rows(row_counts, key_columns, double_columns)
    year_expr = "annee" if "annee" in dtypes else "int(NULL)"
    return (
        row_counts.selectExpr("*", "false AS alone")
        .union(unmatched.selectExpr("*", "true"))
        .groupBy(
            F.lit(name).alias("dataset"), "departement", F.expr(f"{year_expr} AS annee")
        )
        .agg(
            F.expr("sum(if(alone, 0, n_working)) AS n_working"),
            F.expr("sum(if(alone, 0, n_lake)) AS n_lake"),
            F.expr("sum(if(alone, n_working, 0)) AS n_unpublished"),
            F.expr("sum(if(alone, n_lake, 0)) AS n_outdated"),
        )
    )


def _find_unmatched_rows(
    row_counts: DataFrame, key_columns: list[str], double_columns: list[str]
) -> DataFrame:
    """Return the rows with no match in the other store, even within the tolerance.

    The join key includes a narrow magnitude bucket of the double columns, which avoids pairing
    rows that share only their key columns. A row near a bucket boundary goes into both buckets.
    """

    def bucketize(alias: str, factor: float = 1) -> Column:
        magnitude = sum(
            F.abs(F.coalesce(f"{alias}.{column}", F.lit(0)))
            for column in double_columns
        )
        return F.floor(F.log1p(magnitude * factor) / (1000 * TOLERANCE))

    def is_close(column: str) -> Column:
        a = F.col(f"one.{column}")
        b = F.col(f"other.{column}")
        return a.eqNullSafe(b) | (
            F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
        )

    buckets = F.array(
        bucketize("other", 1 - 2 * TOLERANCE), bucketize("other", 1 + 2 * TOLERANCE)
    )
    candidates = row_counts.alias("other").select(
        "*", F.explode(F.array_distinct(buckets)).alias("band")
    )
    conditions = [
        bucketize("one") == F.col("band"),
        F.expr("if(one.n_lake = 0, other.n_lake, other.n_working) > 0"),
        *(F.expr(f"one.{column} <=> other.{column}") for column in key_columns),
        *map(is_close, double_columns),
    ]
    return (
        row_counts.filter("n_working = 0 OR n_lake = 0")
        .alias("one")
        .join(candidates, conditions, "anti")
    )
