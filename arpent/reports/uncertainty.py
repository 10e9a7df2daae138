"""Nonparametric uncertainty estimates for each market's median price and rank."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.hashing import fingerprint, gamma, uniform
from arpent.operators.ordering import with_preceding_row_count
from arpent.operators.prices import MARKET_KEY
from arpent.scratch import broadcast_if_small, materialize_lookup, materialize

# A resample's median falls within _REACH * sqrt(n) positions of the sample median, except with
# a probability of about 1e-9.
_REACH = 3


def median_confidence_intervals(
    sales: DataFrame, mart: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for each ranked market's median price and affordable surface.

    The number of sales below the true median is binomial, so the bounds are the order statistics
    about ``z * sqrt(n) / 2`` positions on either side of the sample median.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    # The Cornish-Fisher correction makes the normal approximation match the binomial quantile.
    width = f"{z}D * sqrt(greatest(nb_ventes - {(z * z - 1) / 6}D, 0))"
    tail_size = f"greatest(floor((nb_ventes - 1 - {width}) / 2), 0)"

    def price_at(position: str) -> str:
        return f"max(if(rows_before <= {position}, prix_m2, NULL))"

    return (
        _cumulative_price_counts(sales)
        .join(materialize_lookup(mart), list(MARKET_KEY))
        .groupBy(*MARKET_KEY, "nb_ventes", "prix_m2_median", "revenu_median")
        .agg(
            F.expr(f"{price_at(tail_size)} AS prix_low"),
            F.expr(f"{price_at(f'nb_ventes - 1 - {tail_size}')} AS prix_high"),
        )
        .selectExpr(
            "* EXCEPT (revenu_median)",
            "try_divide(revenu_median, prix_high) AS surface_low",
            "try_divide(revenu_median, prix_low) AS surface_high",
        )
    )


def bootstrap_rank_stability(
    sales: DataFrame, mart: DataFrame, resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate the bootstrap probability that each ranked market is in the most affordable decile.

    Resamples are never materialized. Only the positions of their two middle values in the market's
    sorted prices are sampled, so the cost per resample does not grow with the number of sales.
    The positions index into an array of about ``6 * sqrt(n)`` prices around the market's median.
    """
    offset = f"greatest(floor(nb_ventes / 2 - {_REACH} * sqrt(nb_ventes)), 0)"
    mart = materialize(
        mart.selectExpr(
            "*", f"{offset} AS first_place", f"nb_ventes - 1 - {offset} AS last_place"
        )
    )
    indices = "sequence(greatest(rows_before, first_place), least(rows_before + n - 1, last_place))"
    central_prices = (
        _cumulative_price_counts(sales)
        .join(broadcast_if_small(mart), list(MARKET_KEY))
        .filter("rows_before <= last_place AND rows_before + n > first_place")
        .selectExpr(*MARKET_KEY, "prix_m2", f"explode({indices}) AS place")
        .groupBy(*MARKET_KEY)
        .agg(F.expr("sort_array(collect_list(prix_m2)) AS central"))
    )
    # Spark's size estimates ignore array lengths and exploded rows, so it would broadcast either.
    # Force a sort-merge join, and join before exploding to one row per resample.
    markets = mart.join(central_prices.hint("merge"), list(MARKET_KEY))
    median_expr = (
        "(get(central, lower - first_place) + get(central, upper - first_place)) / 2"
    )
    group_cols = [*MARKET_KEY, "nb_ventes", "rang_surface_achetable_idf"]
    window = "PARTITION BY resample, type_local"
    in_top_decile = f"rank() OVER ({window} ORDER BY surface DESC) <= ceil(count(*) OVER ({window}) / 10)"
    return (
        _sample_median_positions(markets, resamples, seed)
        .selectExpr(
            "resample",
            *group_cols,
            f"try_divide(revenu_median, {median_expr}) AS surface",
        )
        .selectExpr(*group_cols, f"int({in_top_decile}) AS in_top_tenth")
        .groupBy(*group_cols)
        .agg(F.expr("avg(in_top_tenth) AS top_tenth_chance"))
    )


def _cumulative_price_counts(sales: DataFrame) -> DataFrame:
    """Count the sales at (``n``) and below (``rows_before``) each distinct price per market."""
    price_counts = sales.groupBy(*MARKET_KEY, "prix_m2").agg(F.expr("count(*) AS n"))
    binned = materialize(
        price_counts.selectExpr("*", "floor(log1p(prix_m2) * 256) AS band")
    )
    return with_preceding_row_count(
        binned, MARKET_KEY, block=["band"], order=["prix_m2"], weight="n"
    )


def _sample_median_positions(mart: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Sample the ``lower`` and ``upper`` median positions for each market and resample.

    Uniform order statistics are cumulative sums of n + 1 exponential spacings divided by their
    total, and the spacings below and above the middle each sum to a single gamma variable.
    """
    key = F.col("key")
    shape = F.expr("double((nb_ventes + 1) DIV 2)")
    gap = F.when(F.expr("nb_ventes % 2 = 0"), -F.log(uniform(key, "gap"))).otherwise(0)

    def to_index(cumulative_sum: str) -> str:
        index = f"floor(nb_ventes * ({cumulative_sum}) / (below + gap + above))"
        return f"least(greatest({index}, first_place), last_place)"

    return (
        mart.repartition(mart.sparkSession.sparkContext.defaultParallelism, *MARKET_KEY)
        .selectExpr("*", f"explode(sequence(1, {resamples:d})) AS resample")
        .withColumn("key", fingerprint(*MARKET_KEY, "resample", seed=seed))
        .withColumns(
            {
                "below": gamma(key, "below", shape),
                "gap": gap,
                "above": gamma(key, "above", shape),
            }
        )
        .selectExpr(
            "*", f"{to_index('below')} AS lower", f"{to_index('below + gap')} AS upper"
        )
    )
