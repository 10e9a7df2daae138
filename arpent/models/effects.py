"""Additive effects for high-cardinality categorical features, such as communes and streets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.scratch import materialize_lookup, materialize


class Level(NamedTuple):
    """A grouping level whose effects are shrunk towards 0 by ``prior`` pseudo-observations."""

    keys: tuple[str, ...]
    prior: float = 0.0


@dataclass(frozen=True)
class Effects:
    """Fitted effects: one materialized lookup table of keys and ``level_effect`` per level."""

    tables: Sequence[tuple[Level, DataFrame]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add an ``effect`` column summed over all levels. Unseen or null keys contribute 0."""
        df = df.selectExpr("*", "0D AS effect")
        for level, lookup in self.tables:
            df = df.join(lookup, list(level.keys), "left").selectExpr(
                "* EXCEPT (effect, level_effect)",
                "effect + coalesce(level_effect, 0) AS effect",
            )
        return df


def fit_effects(df: DataFrame, target: str, levels: Sequence[Level]) -> Effects:
    """Fit ``target`` level by level, coarse to fine, each on the residuals of the previous levels.

    The input is scanned once and aggregated at the finest grain. Sums use exact decimal arithmetic,
    so the effects do not depend on row order.
    """
    keys = dict.fromkeys(key for level in levels for key in level.keys)
    totals = materialize(
        df.groupBy(*keys).agg(
            F.expr("count(*) AS n"), F.expr(f"{_exact_sum_sql(target)} AS total")
        )
    )
    model = Effects([])
    for level in levels:
        effect = f"{_exact_sum_sql('total - n * effect')} / (sum(n) + {level.prior}D) AS level_effect"
        lookup = materialize_lookup(
            model.apply(totals).groupBy(*level.keys).agg(F.expr(effect))
        )
        model = Effects([*model.tables, (level, lookup)])
    return model


def _exact_sum_sql(expr: str) -> str:
    return f"double(sum(CAST({expr} AS decimal(24, 8))))"
