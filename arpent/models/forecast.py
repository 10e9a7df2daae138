"""Monthly price forecasts, backtested on the most recent months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import clamp
from arpent.operators.prices import median_prices
from arpent.operators.ranking import filter_by_min_sales
from arpent.reports.trends import MONTH_START, SERIES_KEY, monthly_sales
from arpent.rules import DEFAULT_RULES, MIN_SALES, CleaningRules

# Housing trends decay, so only this fraction of the previous year's drift is extrapolated.
DAMPING = 0.5

_MONTHS_OF_HISTORY = 12


def forecast_department_prices(
    sales: DataFrame,
    horizon: int = 6,
    min_sales: int = MIN_SALES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast the last ``horizon`` months from the preceding year, alongside the actual prices.

    Each department and property type uses its median over that year as a baseline, which is more
    stable than any single month, and applies the damped national drift.
    """
    monthly = monthly_sales(sales)
    end = monthly.agg(F.max("month")).first()[0] or 0
    start = end - horizon + 1
    history = monthly.filter(
        F.col("month").between(start - _MONTHS_OF_HISTORY, start - 1)
    )
    baselines = filter_by_min_sales(median_prices(history, SERIES_KEY), min_sales)
    actuals = median_prices(
        monthly.filter(F.col("month") >= start), [*SERIES_KEY, "month"]
    )

    months_ahead = F.col("month") - (start - (_MONTHS_OF_HISTORY + 1) / 2)
    forecast = F.col("level") * F.exp(DAMPING * _monthly_drift(history) * months_ahead)
    return (
        baselines.selectExpr(
            *SERIES_KEY,
            "prix_m2_median AS level",
            f"explode(sequence({start}, {end})) AS month",
        )
        .join(actuals, [*SERIES_KEY, "month"], "left")
        .select(
            *SERIES_KEY,
            F.expr(MONTH_START),
            F.expr("coalesce(nb_ventes, 0) AS nb_ventes"),
            "prix_m2_median",
            clamp(forecast, rules.min_price_m2, rules.max_price_m2).alias(
                "forecast_prix_m2"
            ),
        )
    )


def _monthly_drift(history: DataFrame) -> float:
    """Estimate the within-series slope of log price on month, shrunk towards 0 when noisy."""
    n, sxx, sxy, syy = (
        history.groupBy(*SERIES_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("regr_sxx(ln(prix_m2), month) AS xx"),
            F.expr("regr_sxy(ln(prix_m2), month) AS xy"),
            F.expr("regr_syy(ln(prix_m2), month) AS yy"),
        )
        .selectExpr("sum(n)", "sum(xx)", "sum(xy)", "sum(yy)")
        .first()
    )
    # Two sales a month apart already give sxx = 0.5; much smaller values are rounding error.
    if not sxy or sxx < 0.25:
        return 0.0
    slope, variance = sxy / sxx, syy / (n * sxx)
    return round(slope * slope**2 / (slope**2 + 4 * variance), 7)
