"""Window operations on groups that are too large for one task.

A window function shuffles each whole partition to one task. This module splits a group into
blocks by its leading sort columns. Rows are sorted only within their block, and the group-wide
window processes just one row per block. All sorts are ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.joins import join_null_safe
from arpent.scratch import materialize


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order``, add the partition ID as ``block``, and materialize.

    Blocks are roughly equal in size regardless of the value distribution, and tied rows share a
    block. ``df`` is read twice, so it should be materialized.
    """
    partitioned = df.repartitionByRange(*map(F.asc_nulls_last, order))
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_preceding_row_count(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Add ``rows_before``: the count of preceding rows in the group, by ``block`` then ``order``.

    Each row counts ``weight`` times. ``df`` is read twice, so it should be materialized.
    """
    block_sizes = df.groupBy(*keys, *block).agg(F.expr(f"sum({weight}) AS size"))
    block_offsets = block_sizes.selectExpr(
        *keys, *block, f"{_preceding_sum_sql('size', keys, block)} AS block_start"
    )
    row_offsets = df.selectExpr(
        "*", f"{_preceding_sum_sql(weight, [*keys, *block], order)} AS in_block"
    )
    return join_null_safe(row_offsets, block_offsets, [*keys, *block]).selectExpr(
        *df.columns, "block_start + in_block AS rows_before"
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, by ``block`` then ``order``.

    It is null for the first row of a group.
    """
    row_struct = f"struct({', '.join(columns)})"
    block_window = _window_spec_sql([*keys, *block], order)
    full_block_window = (
        f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    # The first rows of a group's blocks share a window partition; other rows are salted by block.
    salt = f"if(neighbour IS NULL, NULL, xxhash64({', '.join(block)}))"
    return (
        df.selectExpr(
            "*",
            f"lag({row_struct}) OVER ({block_window}) AS neighbour",
            f"last({row_struct}) OVER ({full_block_window}) AS block_end",
        )
        .selectExpr(
            "*",
            f"lag(block_end) OVER ({_window_spec_sql([*keys, salt], block)}) AS carried",
        )
        .selectExpr(*df.columns, "coalesce(neighbour, carried) AS previous")
    )


def _window_spec_sql(partition_by: Sequence[str], order: Sequence[str]) -> str:
    order_sql = ", ".join(f"{name} NULLS LAST" for name in order)
    return f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_sql}"


def _preceding_sum_sql(
    weight: str, partition_by: Sequence[str], order: Sequence[str]
) -> str:
    return f"sum({weight}) OVER ({_window_spec_sql(partition_by, order)} ROWS UNBOUNDED PRECEDING) - {weight}"
