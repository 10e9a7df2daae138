"""Outlier detection for gifts, family sales, derelict properties and data entry errors.

Detection is unsupervised and uses no fixed price range. Sales are classified by their residual: the
log price minus the expected log price for the street. The residuals are modelled as a Gaussian
mixture with one component per kind of sale, fitted on their histogram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.models.effects import Level, fit_effects
from arpent.operators.prices import MARKET_KEY, median_prices
from arpent.operators.ranking import filter_by_min_sales
from arpent.scratch import materialize_lookup, materialize

MARKET_SALE = "market"
# Sales at about twice the expected price. Reviewers classify nearly all of them as market sales.
PREMIUM_SALE = "premium"

# Kind of sale -> bounds on the fitted mean of its log residual.
KINDS = {
    "token_price": (-16.0, -6.0),
    "understated_or_derelict": (-4.0, -1.7),
    "discounted": (-1.4, -0.7),
    MARKET_SALE: (-0.2, 0.2),
    PREMIUM_SALE: (0.6, 1.4),
    "overstated": (1.7, 4.0),
}

# Minimum sample size for a market's median to be robust to two outliers.
_MIN_LOCAL_SALES = 5

_LEVELS = (Level(("code_commune",), prior=2), Level(("code_commune", "voie"), prior=6))

# Together these limit the histogram to 2,001 bins.
_MAX_LOG_RESIDUAL = 20
_BINS_PER_UNIT = 50

_MIN_STDDEV = 0.1
_EM_ITERATIONS = 100


class MixtureComponent(NamedTuple):
    """One kind of sale: its mixture weight and its log residual's mean and standard deviation."""

    share: float
    mean: float
    deviation: float

    def log_density(self, residual: Column) -> Column:
        """Return the log of the weighted density, up to a constant shared by all components."""
        z_score = (residual - self.mean) / self.deviation
        return float(np.log(self.share / self.deviation)) - z_score * z_score / 2


def detect_atypical_sales(sales: DataFrame) -> DataFrame:
    """Return each priced sale's expected price, most likely ``kind`` and outlier probability.

    ``sales`` should be filtered by every cleaning rule except the price range.
    """
    residuals = _with_price_residuals(sales)
    bins = residuals.groupBy(
        F.expr(f"round(gap * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT}")
    ).count()
    histogram = np.array(sorted(bins.collect()), dtype=float).reshape(-1, 2)
    mixture = _fit_mixture(*histogram.T)

    log_densities = {
        kind: comp.log_density(F.col("gap")) for kind, comp in mixture.items()
    }
    candidates = ", ".join(
        f"struct({kind} AS density, '{kind}' AS kind)" for kind in KINDS
    )
    odds = {kind: f"exp({kind} - greatest({', '.join(KINDS)}))" for kind in KINDS}
    typical_prob = (
        f"({odds[MARKET_SALE]} + {odds[PREMIUM_SALE]}) / ({' + '.join(odds.values())})"
    )
    return residuals.withColumns(log_densities).selectExpr(
        "src_order",
        *MARKET_KEY,
        "prix_m2",
        "expected_prix_m2",
        f"greatest({candidates}).kind AS kind",
        f"1 - {typical_prob} AS atypical_chance",
    )


def _with_price_residuals(sales: DataFrame) -> DataFrame:
    """Add ``expected_prix_m2`` and ``gap``, the log ratio of actual to expected price.

    The input still contains outliers, so the baseline is the market median, falling back to the
    department median. Residuals are clamped to limit each sale's influence on the location effects.
    """
    sales = materialize(sales.select("src_order", *MARKET_KEY, "voie", "prix_m2"))
    dept_key = ["departement", "type_local"]
    regional = median_prices(sales, dept_key).selectExpr(
        *dept_key, "prix_m2_median AS regional"
    )
    local = filter_by_min_sales(
        median_prices(sales, MARKET_KEY), _MIN_LOCAL_SALES
    ).selectExpr(*MARKET_KEY, "prix_m2_median AS local")
    sales_with_baseline = (
        sales.join(materialize_lookup(regional), dept_key)
        .join(materialize_lookup(local), list(MARKET_KEY), "left")
        .selectExpr("*", "coalesce(local, regional) AS base")
    )
    effects = fit_effects(
        sales_with_baseline, _clamped_log_ratio_sql("base", limit=1), _LEVELS
    )
    return materialize(
        effects.apply(sales_with_baseline)
        .selectExpr("*", "base * exp(effect) AS expected_prix_m2")
        .selectExpr(
            "src_order",
            *MARKET_KEY,
            "prix_m2",
            "expected_prix_m2",
            f"{_clamped_log_ratio_sql('expected_prix_m2', _MAX_LOG_RESIDUAL)} AS gap",
        )
    )


def _clamped_log_ratio_sql(baseline_col: str, limit: int) -> str:
    return f"least(greatest(ln(prix_m2) - ln({baseline_col}), -{limit}), {limit})"


def _fit_mixture(
    residuals: np.ndarray, counts: np.ndarray
) -> dict[str, MixtureComponent]:
    """Fit the mixture by EM. One pseudo-observation per component keeps empty ones well defined."""
    low, high = np.array(list(KINDS.values())).T
    prior_means = (low + high) / 2
    prior_stddevs = np.maximum((high - low) / 4, 0.25)
    weights = np.array([0.95 if kind == MARKET_SALE else 0.01 for kind in KINDS])
    means, stddevs = prior_means, prior_stddevs
    residuals = residuals[:, None]
    counts = counts[:, None]
    for _ in range(_EM_ITERATIONS):
        log_density = (
            np.log(weights / stddevs) - ((residuals - means) / stddevs) ** 2 / 2
        )
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        soft_counts = counts * density / density.sum(axis=1, keepdims=True)
        sizes = soft_counts.sum(axis=0) + 1
        weights = sizes / sizes.sum()
        means = np.clip(
            ((soft_counts * residuals).sum(axis=0) + prior_means) / sizes, low, high
        )
        sum_squares = (soft_counts * (residuals - means) ** 2).sum(
            axis=0
        ) + prior_stddevs**2
        stddevs = np.maximum(np.sqrt(sum_squares / sizes), _MIN_STDDEV)
    fitted = zip(weights.tolist(), means.tolist(), stddevs.tolist())
    return {kind: MixtureComponent(*params) for kind, params in zip(KINDS, fitted)}
