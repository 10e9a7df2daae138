"""Prices per square metre by market, defined as a commune and a dwelling type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.cleaning import FILE_ORDER
from arpent.operators.quantiles import group_with_quantiles, median
from arpent.scratch import materialize

MARKET_KEY = ("departement", "code_commune", "type_local")


def commune_prices(
    sales: DataFrame,
    per: Sequence[str] = (),
    order: Sequence[str] = FILE_ORDER,
    stored: bool = False,
) -> DataFrame:
    """Compute the clean sale count, mean price and exact median price per market.

    Communes are grouped by code, since names vary in spelling and are not unique. The output uses
    the first non-null name by ``order``. ``per`` adds grouping columns, such as the year. ``sales``
    is read twice, so it is materialized first unless ``stored`` indicates that it already is.
    """
    keys = [*per, *MARKET_KEY]
    required_columns = [*keys, *order, "commune", "prix_m2"]
    commune_sales = sales.filter("code_commune_dvf IS NOT NULL").selectExpr(
        *required_columns
    )
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    return group_with_quantiles(
        commune_sales if stored else materialize(commune_sales),
        keys,
        {"prix_m2_median": median("prix_m2")},
        F.expr(f"min_by(commune, if(commune IS NULL, NULL, {sort_key})) AS commune"),
        F.expr("count(*) AS nb_ventes"),
        F.expr("avg(prix_m2) AS prix_m2_moyen"),
    )


def median_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``nb_ventes`` and the exact ``prix_m2_median`` of materialized sales by ``keys``."""
    return group_with_quantiles(
        sales,
        keys,
        {"prix_m2_median": median("prix_m2")},
        F.expr("count(*) AS nb_ventes"),
    )
