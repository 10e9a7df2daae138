"""Monthly price trends and year-over-year rank changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.lines import with_sale_date
from arpent.operators.prices import MARKET_KEY
from arpent.operators.quantiles import GroupExpansion, group_with_quantiles, median
from arpent.scratch import materialize

SERIES_KEY = ("departement", "type_local")

# Converts ``month``, the number of calendar months since year 0, to the first day of that month.
MONTH_START = "make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start"


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Return the materialized series key, ``month`` and price of each clean sale with a date."""
    month_expr = "year(sale_date) * 12 + month(sale_date) - 1 AS month"
    dated_sales = materialize(
        with_sale_date(sales).selectExpr(*SERIES_KEY, month_expr, "prix_m2")
    )
    return dated_sales.filter("month IS NOT NULL")


def monthly_price_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly and trailing 12-month medians and the YoY ratio per department and type."""
    period_stats = group_with_quantiles(
        monthly_sales(sales).withColumn("whole_year", F.lit(False)),
        [*SERIES_KEY, "month", "whole_year"],
        {"median": median("prix_m2")},
        F.expr("count(*) AS n"),
        spread=GroupExpansion(_with_trailing_windows, within=SERIES_KEY),
    )
    monthly_stats = period_stats.groupBy(*SERIES_KEY, "month").agg(
        F.expr("max(if(whole_year, NULL, n)) AS nb_ventes"),
        F.expr("max(if(whole_year, NULL, median)) AS prix_m2_median"),
        F.expr("max(if(whole_year, n, NULL)) AS nb_ventes_12m"),
        F.expr("max(if(whole_year, median, NULL)) AS median_12m"),
    )
    prior_year_median = f"""
        max(prix_m2_median) OVER (
            PARTITION BY {", ".join(SERIES_KEY)} ORDER BY month
            RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)
    """
    return monthly_stats.filter("nb_ventes > 0").selectExpr(
        *SERIES_KEY,
        MONTH_START,
        "nb_ventes",
        "prix_m2_median",
        "nb_ventes_12m",
        "median_12m",
        f"try_divide(prix_m2_median, {prior_year_median}) AS year_ratio",
    )


def _with_trailing_windows(rows: DataFrame) -> DataFrame:
    """Explode each row into its own month and the 12 trailing-year windows that contain it."""
    return rows.withColumn("lag", F.expr("explode(sequence(-1, 11))")).withColumns(
        {"month": F.expr("month + greatest(lag, 0)"), "whole_year": F.expr("lag >= 0")}
    )


def yearly_rank_movers(yearly_mart: DataFrame, years: DataFrame) -> DataFrame:
    """Compute each market's rank change between consecutive years.

    ``years`` lists each ``annee`` that has a source file, since a year may have no ranked markets.
    """
    comparable_years = years.intersect(years.selectExpr("annee + 1"))
    movement_expr = """
        CASE WHEN previous_rang IS NULL THEN 'entered' WHEN rang IS NULL THEN 'left'
             WHEN rang < previous_rang THEN 'up' WHEN rang > previous_rang THEN 'down'
             ELSE 'same' END
    """
    return (
        yearly_mart.selectExpr("*", "explode(array(0, 1)) AS lag")
        .groupBy(F.expr("annee + lag AS annee"), *MARKET_KEY)
        .agg(
            F.expr("max(if(lag = 0, rang_surface_achetable_idf, NULL)) AS rang"),
            F.expr(
                "max(if(lag = 1, rang_surface_achetable_idf, NULL)) AS previous_rang"
            ),
            F.expr("max(if(lag = 0, prix_m2_median, NULL)) AS price"),
            F.expr("max(if(lag = 1, prix_m2_median, NULL)) AS previous_price"),
        )
        .join(comparable_years, "annee", "left_semi")
        .selectExpr(
            "annee",
            *MARKET_KEY,
            "rang",
            "previous_rang",
            f"{movement_expr} AS movement",
            "try_divide(price, previous_price) AS price_ratio",
        )
    )
