"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` buffers every distinct value of a group in one task, which would run out
of memory on a commune with a third of all sales. Clamping values to a bracket (a lower and upper
bound) around a quantile preserves that quantile and leaves few distinct values. Narrow brackets
are therefore computed first for large groups, from histograms aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.joins import join_null_safe
from arpent.scratch import (
    broadcast_if_small,
    drop_materialized,
    materialize_lookup,
    materialize,
    stored_bytes,
)

# Groups with more values than this get brackets, and brackets with more are narrowed further.
MAX_VALUES = 100_000
# Estimated memory per value. Tables within the byte budget for MAX_VALUES need no brackets.
_BYTES_PER_VALUE = 32

# The first histogram is logarithmic, with LOG_CELLS bins per factor of e. Later ones split the
# remaining bracket into CELLS equal-width bins.
LOG_CELLS = 64
CELLS = 1024


class GroupExpansion(NamedTuple):
    """Defines overlapping groups: ``repeat`` expands a row into one row per group it belongs to.

    It also runs on histograms, so it may only read key columns. The ``within`` keys are unchanged.
    """

    repeat: Callable[[DataFrame], DataFrame]
    within: Sequence[str]


class Quantile(NamedTuple):
    """The value at position ``probability * (n - 1)`` among a column's n sorted values."""

    column: str
    probability: float


def median(column: str) -> Quantile:
    """Return the 0.5 quantile: the middle value, or the mean of the two middle values."""
    return Quantile(column, 0.5)


def group_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
    spread: GroupExpansion | None = None,
) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute ``aggregates`` followed by the named quantiles.

    ``rows`` should be materialized. It is scanned for the histogram and again for the result, with
    extra scans only while a bracket holds too many values. A table of a few MB is scanned once.
    """
    specs = sorted(set(quantiles.values()))
    values = {column: F.col(column) for column, _ in specs}
    expanded = spread.repeat(rows) if spread else rows
    if stored_bytes(rows) > MAX_VALUES * _BYTES_PER_VALUE:
        if (brackets := _find_brackets(rows, keys, specs, spread)) is not None:
            expanded = join_null_safe(expanded, brackets, keys, "left")
            values = {column: _clamp_to_brackets(column, specs) for column in values}
    expanded = expanded.withColumns(
        {f"clamped_{name}": value for name, value in values.items()}
    )
    return expanded.groupBy(*keys).agg(*aggregates, *_percentiles(quantiles))


def _percentiles(quantiles: Mapping[str, Quantile]) -> list[Column]:
    results = []
    for name, (column, probability) in quantiles.items():
        # Request all of a column's quantiles in each expression so they share an aggregation buffer.
        probabilities = [
            spec.probability for spec in quantiles.values() if spec.column == column
        ]
        percentile_sql = f"percentile(clamped_{column}, array({', '.join(f'{p}D' for p in probabilities)}))"
        results.append(
            F.expr(f"{percentile_sql}[{probabilities.index(probability)}] AS {name}")
        )
    return results


def _clamp_to_brackets(column: str, specs: Sequence[Quantile]) -> Column:
    """Clamp each value to the lowest bracket that it does not exceed, or else to the highest.

    Small groups have no brackets, so their values are unchanged.
    """
    slots = [slot for slot, quantile in enumerate(specs) if quantile.column == column]
    cases = [
        f"WHEN {column} <= high_{slot} THEN greatest({column}, low_{slot})"
        for slot in slots
    ]
    overflow_case = f"WHEN {column} > high_{slots[-1]} THEN high_{slots[-1]}"
    return F.expr(f"CASE {' '.join(cases)} {overflow_case} ELSE {column} END")


def _find_brackets(
    rows: DataFrame,
    keys: Sequence[str],
    specs: Sequence[Quantile],
    spread: GroupExpansion | None,
) -> DataFrame | None:
    """Return the quantile bounds ``low_<slot>`` and ``high_<slot>`` of each large group, if any."""
    columns = sorted({column for column, _ in specs})
    measures = ", ".join(
        f"struct('{c}' AS measure, double({c}) AS value)" for c in columns
    )
    values = rows.selectExpr(*keys, f"inline(array({measures}))").filter(
        "value IS NOT NULL"
    )
    log_bin_sql = f"floor(signum(value) * ln(1 + abs(value)) * {LOG_CELLS})"
    bins = _histogram(values, [*keys, "measure"], log_bin_sql)
    if spread:
        bins = _merge_histograms(
            spread.repeat(bins.repartition(*spread.within)), [*keys, "measure"]
        )
        values = spread.repeat(values)
    passes = [_narrow_brackets(_explode_quantile_slots(bins, specs), keys)]

    # Each bound of a bracket gets its own bin, so every pass makes progress.
    linear_bin_sql = f"""
        CASE WHEN value <= low THEN -1 WHEN value >= high THEN {CELLS + 1}
             ELSE floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {CELLS}) END
    """
    is_oversized = F.col("n_inside") > MAX_VALUES
    while (
        max_count := passes[-1].agg(F.max("n_inside")).first()[0]
    ) and max_count > MAX_VALUES:
        oversized = (
            broadcast_if_small(passes[-1]).filter(is_oversized).drop("probability")
        )
        bracketed = join_null_safe(
            _explode_quantile_slots(values, specs), oversized, [*keys, "slot"]
        )
        bracketed = bracketed.withColumn(
            "value", F.expr("least(greatest(value, low), high)")
        )
        passes.append(
            _narrow_brackets(
                _histogram(bracketed, [*keys, "slot", "probability"], linear_bin_sql),
                keys,
            )
        )

    bounds = [
        F.expr(f"max(if(slot = {slot}, {bound}, NULL)) AS {bound}_{slot}")
        for slot in range(len(specs))
        for bound in ("low", "high")
    ]
    converged = reduce(DataFrame.unionByName, passes).filter(~is_oversized)
    brackets = (
        None
        if max_count is None
        else materialize_lookup(converged.groupBy(*keys).agg(*bounds))
    )
    drop_materialized(*passes)
    return brackets


def _histogram(values: DataFrame, keys: Sequence[str], bin_sql: str) -> DataFrame:
    """Compute the count (``n``), min (``least``) and max (``most``) per group and bin."""
    bin_columns = f"{bin_sql} AS cell", "1 AS n", "value AS least", "value AS most"
    return _merge_histograms(values.selectExpr(*keys, *bin_columns), keys)


def _merge_histograms(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bins.groupBy(*keys, "cell").agg(
        F.expr("sum(n) AS n"),
        F.expr("min(least) AS least"),
        F.expr("max(most) AS most"),
    )


def _explode_quantile_slots(rows: DataFrame, specs: Sequence[Quantile]) -> DataFrame:
    """Explode each row into one per quantile of its measure, with ``slot`` and ``probability``."""
    slots = ", ".join(
        f"struct('{column}' AS subject, {slot} AS slot, {probability}D AS probability)"
        for slot, (column, probability) in enumerate(specs)
    )
    return rows.selectExpr("*", f"inline(array({slots}))").filter("subject = measure")


def _narrow_brackets(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the value range of the bin containing the quantile, per large group and slot."""
    bracket_keys = [*keys, "slot", "probability"]
    window = f"PARTITION BY {', '.join(bracket_keys)}"
    return materialize(
        bins.selectExpr(
            "*",
            f"sum(n) OVER ({window} ORDER BY cell) AS n_through",
            f"sum(n) OVER ({window}) AS size",
        )
        .selectExpr("*", "(size - 1) * probability AS position")
        .filter(f"size > {MAX_VALUES}")
        .filter("n_through > floor(position) AND n_through - n <= ceil(position)")
        .groupBy(*bracket_keys)
        # Two bins remain when the quantile falls in the gap between them.
        .agg(
            F.expr("if(count(*) = 1, min(least), min(most)) AS low"),
            F.expr("if(count(*) = 1, max(most), max(least)) AS high"),
            F.expr(
                "if(count(*) = 1 AND min(least) < max(most), sum(n), 0) AS n_inside"
            ),
        )
    )
