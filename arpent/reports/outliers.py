"""Outlier detection using per-market thresholds instead of the national price band."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators import quantiles
from arpent.operators.prices import MARKET_KEY
from arpent.operators.quantiles import Quantile, group_with_quantiles, median
from arpent.operators.ranking import filter_by_min_sales
from arpent.rules import MIN_SALES
from arpent.scratch import (
    broadcast_if_small,
    drop_materialized,
    materialize_lookup,
    materialize,
    replace_materialized,
)

# Prevents floating-point error from creating outliers when a market's prices are all equal.
_TOLERANCE = 1e-9


def local_price_outliers(
    sales: DataFrame, iqr_multiplier: float = 1.5, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return sales priced more than ``iqr_multiplier`` IQRs outside their market's quartiles."""
    sales = materialize(sales.select("src_order", *MARKET_KEY, "prix_m2"))
    quartiles = group_with_quantiles(
        sales,
        MARKET_KEY,
        {"q1": Quantile("prix_m2", 0.25), "q3": Quantile("prix_m2", 0.75)},
        F.expr("count(*) AS nb_ventes"),
    )
    q1, q3 = F.col("q1"), F.col("q3")
    fences = filter_by_min_sales(quartiles, min_sales).select(
        *MARKET_KEY,
        (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
    )
    return (
        sales.join(materialize_lookup(fences), list(MARKET_KEY))
        .where("prix_m2 < low_fence OR prix_m2 > high_fence")
        .selectExpr(
            *sales.columns,
            "low_fence",
            "high_fence",
            "if(prix_m2 < low_fence, 'low', 'high') AS side",
        )
    )


def trim_outliers(sales: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Sigma-clip each market's log prices until convergence and summarise the remaining sales.

    The remaining prices always form an interval, so only each market's bounds need computing.
    """
    sales = materialize(
        sales.selectExpr(*MARKET_KEY, "prix_m2", "ln(prix_m2) AS log_price")
    )
    market_sizes = sales.groupBy(*MARKET_KEY).count()
    large_markets = materialize_lookup(
        market_sizes.where(F.col("count") > quantiles.MAX_VALUES)
    )
    bounds = _trim_in_memory(
        sales.join(large_markets, list(MARKET_KEY), "left_anti"), n_sigma
    )
    if not large_markets.isEmpty():
        bounds = bounds.unionByName(_trim_distributed(sales, large_markets, n_sigma))

    masked_sales = sales.join(
        materialize_lookup(bounds), list(MARKET_KEY), "left"
    ).selectExpr(
        "*",
        "if(n_cuts IS NULL OR log_price BETWEEN low AND high, prix_m2, NULL) AS kept",
    )
    trimmed_stats = group_with_quantiles(
        masked_sales,
        MARKET_KEY,
        {"prix_m2_median": median("kept")},
        F.expr("count(*) AS n_start"),
        F.expr("count(kept) AS n_kept"),
        F.expr("int(coalesce(max(n_cuts), 0)) AS n_rounds"),
        F.expr("min(kept) AS prix_m2_min"),
        F.expr("max(kept) AS prix_m2_max"),
    )
    return trimmed_stats.selectExpr("* EXCEPT (prix_m2_max)", "prix_m2_max")


def _trim_in_memory(sales: DataFrame, n_sigma: float) -> DataFrame:
    """Compute ``low``, ``high`` and ``n_cuts`` for markets known to fit in a task's memory."""

    def sigma_clip(values: np.ndarray) -> tuple[float, float, int]:
        n_iterations = 0
        while len(values) > 1:
            is_outlier = (
                np.abs(values - values.mean())
                > n_sigma * values.std(ddof=1) + _TOLERANCE
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            n_iterations = n_iterations + 1
        return values.min(), values.max(), n_iterations

    @F.pandas_udf("low double, high double, n_cuts long")
    def compute_bounds(log_prices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, log_prices), columns=["low", "high", "n_cuts"]
        )

    return (
        sales.groupBy(*MARKET_KEY)
        .agg(F.collect_list("log_price").alias("log_prices"))
        .where("size(log_prices) > 1")
        .select(*MARKET_KEY, compute_bounds("log_prices").alias("bounds"))
        .selectExpr(*MARKET_KEY, "bounds.*")
    )


def _trim_distributed(
    sales: DataFrame, markets: DataFrame, n_sigma: float
) -> DataFrame:
    """Compute bounds for ``markets`` of any size, with one map-side aggregation per iteration.

    Their prices are materialized separately, and again whenever a market converges, so each
    iteration scans only the markets that had outliers in the previous one.
    """
    active_sales = materialize(
        sales.join(markets, list(MARKET_KEY), "semi").select(*MARKET_KEY, "log_price")
    )
    n_materialized = markets.count()
    bounds_history = [_compute_next_bounds(active_sales, n_sigma)]
    while n_unconverged := bounds_history[-1].count():
        joined = active_sales.join(
            broadcast_if_small(bounds_history[-1]), list(MARKET_KEY)
        )
        remaining = joined.where("log_price BETWEEN low AND high").select(
            active_sales.columns
        )
        if n_unconverged < n_materialized:
            remaining = active_sales = replace_materialized(active_sales, remaining)
            n_materialized = n_unconverged
        bounds_history.append(_compute_next_bounds(remaining, n_sigma))
    drop_materialized(active_sales)
    return (
        reduce(DataFrame.unionByName, bounds_history)
        .groupBy(*MARKET_KEY)
        .agg(
            F.expr("max(low) AS low"),
            F.expr("min(high) AS high"),
            F.expr("count(*) AS n_cuts"),
        )
    )


def _compute_next_bounds(remaining: DataFrame, n_sigma: float) -> DataFrame:
    """Compute tighter bounds for each market that still has outliers."""
    max_deviation = n_sigma * F.stddev_samp("log_price") + _TOLERANCE
    return materialize(
        remaining.groupBy(*MARKET_KEY)
        .agg(
            max_deviation.alias("reach"),
            F.expr("avg(log_price) AS mean"),
            F.expr("min(log_price) AS least"),
            F.expr("max(log_price) AS most"),
        )
        .where("least < mean - reach OR most > mean + reach")
        .selectExpr(
            *MARKET_KEY,
            "greatest(least, mean - reach) AS low",
            "least(most, mean + reach) AS high",
        )
    )
