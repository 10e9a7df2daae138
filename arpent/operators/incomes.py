"""The income dimension, and the surface affordable with one year of income."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent import schemas
from arpent.functions.geography import parent_code
from arpent.functions.numbers import finite_or_null
from arpent.functions.parsing import zero_pad

COMMUNE_LEVEL = "Commune"


def padded_commune_code() -> Column:
    """Return the indicator ``id`` as ``code_commune_insee``, with leading zeros restored."""
    return zero_pad(F.col("id"), 5).alias("code_commune_insee")


def filter_commune_rows(indicators: DataFrame) -> DataFrame:
    """Keep the commune-level indicator rows."""
    return indicators.filter(F.col("niveau") == COMMUNE_LEVEL)


def commune_incomes(indicators: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by commune code, keeping the first row even if its income is suppressed.

    ``carry`` lists additional indicator columns to pass through from that row.
    """
    first_row_sql = (
        f"min_by(struct({', '.join(['nom', 'revenu', *carry])}), src_order) AS winner"
    )
    return (
        filter_commune_rows(indicators)
        .groupBy(padded_commune_code())
        .agg(F.expr(first_row_sql))
        .selectExpr("code_commune_insee", "winner.*")
        .withColumn("revenu", finite_or_null(F.col("revenu")))
        .withColumnsRenamed({"nom": "nom_commune_insee", "revenu": "revenu_median"})
    )


def resolve_income_code(
    df: DataFrame, incomes: DataFrame, code_column: str = "code_commune"
) -> DataFrame:
    """Add the join key ``code_commune_insee``: the row's code if in ``incomes``, else its city's.

    Only missing codes fall back to the parent city. A district with a suppressed income does not.
    """
    income_codes = incomes.selectExpr("code_commune_insee").distinct()
    return df.join(
        income_codes, F.expr(f"{code_column} = code_commune_insee"), "left"
    ).withColumn(
        "code_commune_insee",
        F.coalesce("code_commune_insee", parent_code(F.col(code_column))),
    )


def join_incomes(
    df: DataFrame, incomes: DataFrame, code_column: str = "code_commune"
) -> DataFrame:
    """Left join ``incomes`` on the resolved commune code, never on the commune name."""
    return resolve_income_code(df, incomes, code_column).join(
        incomes, "code_commune_insee", "left"
    )


def with_affordable_surface(df: DataFrame) -> DataFrame:
    """Add ``surface_achetable_m2``: what a year of median income buys at the median price."""
    return df.selectExpr(
        "*", "try_divide(revenu_median, prix_m2_median) AS surface_achetable_m2"
    )


def purchasing_power(
    prices: DataFrame, incomes: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Enrich commune prices with income and affordable surface, both null for unmatched rows."""
    joined = with_affordable_surface(join_incomes(prices, incomes))
    return joined.selectExpr(*per, *schemas.parse_schema(schemas.PURCHASING_POWER))
