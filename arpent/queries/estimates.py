"""Approximate aggregations, confidence intervals and fitted models.

Results are validated against bounds rather than reference SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.models import (
    atypical,
    forecast,
    hedonic,
    imputation,
    indices,
    segments,
    valuation,
)
from arpent.operators.cleaning import clean_sales, get_clean_sales_with_commune
from arpent.operators.incomes import purchasing_power
from arpent.operators.prices import MARKET_KEY, commune_prices
from arpent.operators.ranking import rank_markets
from arpent.queries import inputs
from arpent.reports import estimates, resales, reviews, uncertainty
from arpent.rules import DEFAULT_RULES
from arpent.scratch import materialize
from arpent.sources.tables import read_table


def approx_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the affordable floor area in a single pass using approximate medians."""
    sales = get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    return estimates.approx_purchasing_power(
        sales, inputs.load_incomes(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles before the price band filter, to help choose its bounds."""
    sales = clean_sales(inputs.lines(spark, data_dir), DEFAULT_RULES.without_band())
    return estimates.approx_price_quantiles(sales)


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sale and parcel counts by department, by year and overall."""
    return estimates.approx_distinct_sales(inputs.lines(spark, data_dir))


def median_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each ranked market's median price and affordable area."""
    return uncertainty.median_confidence_intervals(
        *_build_sales_and_mart(spark, data_dir)
    )


def bootstrap_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each ranked market's probability of being in the most affordable decile."""
    return uncertainty.bootstrap_rank_stability(*_build_sales_and_mart(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index per department, adjusted for the commune mix of sales."""
    return indices.mix_adjusted_price_index(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a national quarterly price index from repeat sales of the same dwellings."""
    return indices.repeat_sales_index(
        resales.repeat_sale_pairs(inputs.lines(spark, data_dir))
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effects of floor area, rooms and time per department and dwelling type."""
    return hedonic.hedonic_price_model(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    )


def predict_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the latest year's clean sales with a model trained on earlier years."""
    return valuation.predict_sale_prices(clean_sales(inputs.lines(spark, data_dir)))


def impute_missing_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dwelling floor areas, and predict those of clean sales for validation."""
    return imputation.impute_missing_surfaces(inputs.lines(spark, data_dir))


def impute_missing_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict incomes for all communes, whether the actual value is published or suppressed."""
    prices = inputs.prices(spark, data_dir)
    return imputation.impute_missing_incomes(inputs.indicators(spark, data_dir), prices)


def cluster_commune_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ranked markets into five segments by price, income and sales volume."""
    return segments.cluster_commune_markets(inputs.mart(spark, data_dir))


def forecast_department_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly median prices for the last six months."""
    return forecast.forecast_department_prices(
        clean_sales(inputs.lines(spark, data_dir))
    )


def learn_atypical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each priced single-dwelling sale's class and probability of being atypical."""
    sales = clean_sales(inputs.lines(spark, data_dir), DEFAULT_RULES.without_band())
    return atypical.detect_atypical_sales(sales)


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales flagged by the model and by the price band, per reviewer verdict."""
    sale_reviews = read_table(spark, data_dir, "sale_reviews")
    return reviews.review_agreement(learn_atypical_sales(spark, data_dir), sale_reviews)


def _build_sales_and_mart(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    required_cols = ["src_order", *MARKET_KEY, "code_commune_dvf", "commune", "prix_m2"]
    sales = materialize(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir)).select(
            *required_cols
        )
    )
    purchasing_power_df = purchasing_power(
        commune_prices(sales), inputs.load_incomes(spark, data_dir)
    )
    return sales, rank_markets(purchasing_power_df)
