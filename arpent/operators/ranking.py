"""Market rankings.

These windows run over one row per commune and dwelling type. Their size is bounded by the number
of communes, about 35,000, and does not grow with the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent import schemas
from arpent.rules import MIN_SALES


def filter_by_min_sales(markets: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Keep the markets with at least ``min_sales`` sales."""
    return markets.filter(F.col("nb_ventes") >= min_sales)


def filter_rankable_markets(
    markets: DataFrame, min_sales: int = MIN_SALES
) -> DataFrame:
    """Keep the markets with a non-null income and price and at least ``min_sales`` sales."""
    complete_markets = markets.filter(
        "revenu_median IS NOT NULL AND prix_m2_median IS NOT NULL"
    )
    return filter_by_min_sales(complete_markets, min_sales)


def surface_rank(*partition_by: str) -> Column:
    """Rank by affordable surface, largest first. Ties share a rank and leave a gap."""
    window = Window.partitionBy(*partition_by).orderBy(F.desc("surface_achetable_m2"))
    return F.rank().over(window).cast("long")


def rank_markets(
    markets: DataFrame, min_sales: int = MIN_SALES, per: Sequence[str] = ()
) -> DataFrame:
    """Build the mart by ranking eligible markets per dwelling type, overall and by department.

    The overall rank is named after the Paris region (``idf``), but covers all input departments.
    """
    ranks = {
        "rang_surface_achetable_idf": surface_rank(*per, "type_local"),
        "rang_surface_achetable_departement": surface_rank(
            *per, "type_local", "departement"
        ),
    }
    ranked = filter_rankable_markets(markets, min_sales).withColumns(ranks)
    return ranked.selectExpr(*per, *schemas.parse_schema(schemas.MART))


def top_markets(
    markets: DataFrame, measure: str, limit: int, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return each department's top markets and their ``place`` by descending ``measure``, nulls last."""
    order = F.desc_nulls_last(measure), "code_commune", "type_local"
    row_number = F.row_number().over(Window.partitionBy("departement").orderBy(*order))
    return (
        filter_by_min_sales(markets, min_sales)
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .withColumn("place", F.col("place").cast("long"))
    )
