"""Housing affordability reports by territory, year, dwelling size and income."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.geography import parent_code
from arpent.functions.numbers import finite_or_null
from arpent.operators.graph import resolve_roots, replace_by_root
from arpent.operators.incomes import (
    join_incomes,
    padded_commune_code,
    resolve_income_code,
    with_affordable_surface,
)
from arpent.operators.lines import with_rooms
from arpent.operators.prices import MARKET_KEY, median_prices
from arpent.operators.quantiles import group_with_quantiles, median
from arpent.operators.ranking import filter_rankable_markets, surface_rank, top_markets
from arpent.rules import MIN_SALES
from arpent.scratch import materialize_lookup, materialize

# Maps each indicator level above the commune to its column in the geography table.
TERRITORY_LEVELS = {
    "EPCI": "code_epci",
    "Département": "code_departement",
    "Région": "code_region",
}

_MEASURES = ("nb_ventes", "prix_m2_median", "revenu_median", "surface_achetable_m2")


def top_affordable_communes(
    purchasing_power: DataFrame, limit: int = 15, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return the most affordable markets per department. Markets with no income data sort last."""
    top = top_markets(purchasing_power, "surface_achetable_m2", limit, min_sales)
    return top.selectExpr(
        "departement", "place", "code_commune", "commune", "type_local", *_MEASURES
    )


def territory_affordability(
    sales: DataFrame, indicators: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute the affordable surface area per EPCI (group of communes), department and region.

    Median prices are computed from individual sales, not from commune medians.
    """
    levels = ", ".join(
        f"'{level}', {column}" for level, column in TERRITORY_LEVELS.items()
    )
    memberships = geography.selectExpr(
        "code_commune", f"stack({len(TERRITORY_LEVELS)}, {levels}) AS (niveau, code)"
    ).filter("code IS NOT NULL")
    sales = materialize(sales.select("code_commune", "type_local", "prix_m2"))
    keys = ["niveau", "code", "type_local"]
    prices = median_prices(
        sales.join(materialize_lookup(memberships), "code_commune"), keys
    )

    # Strip leading zeros from the join key: the indicator file often drops them, and codes have
    # no fixed width to pad to.
    incomes = indicators.groupBy(
        "niveau", F.expr("trim(LEADING '0' FROM id) AS number")
    ).agg(finite_or_null(F.min_by("revenu", "src_order")).alias("revenu_median"))
    keyed_prices = prices.selectExpr("*", "trim(LEADING '0' FROM code) AS number")
    joined = keyed_prices.join(incomes, ["niveau", "number"], "left")
    return with_affordable_surface(joined).selectExpr(*keys, *_MEASURES)


def whole_city_ranking(
    sales: DataFrame, incomes: DataFrame, min_sales: int = MIN_SALES
) -> DataFrame:
    """Rank communes with the districts of Paris, Lyon and Marseille rolled up to their city."""
    keys = ["parent_code", "type_local"]
    city_sales = sales.withColumn("parent_code", parent_code(F.col("code_commune")))
    prices = median_prices(materialize(city_sales.select(*keys, "prix_m2")), keys)
    joined = prices.join(incomes, F.expr("parent_code = code_commune_insee"))
    return filter_rankable_markets(with_affordable_surface(joined), min_sales).select(
        *keys, *_MEASURES, surface_rank("type_local").alias("rang")
    )


def merged_commune_affordability(
    sales: DataFrame, incomes: DataFrame, mergers: DataFrame
) -> DataFrame:
    """Compute affordability by current commune code, resolving mergers transitively.

    If merger records conflict, the latest is used. Codes that lead to a cycle are left unchanged.
    """
    successors = (
        mergers.filter("code_avant <> code_apres")
        .groupBy(F.col("code_avant").alias("node"))
        .agg(
            F.expr(
                "min_by(code_apres, struct(-unix_date(date_effet), code_apres)) AS target"
            )
        )
    )
    current_codes = resolve_roots(successors)
    sales = materialize(sales.select("code_commune", "type_local", "prix_m2"))
    remapped = replace_by_root(
        sales.withColumn("current_code", F.col("code_commune")),
        "current_code",
        current_codes,
    )
    keys = ["current_code", "type_local"]
    code_counts = remapped.groupBy(*keys).agg(
        F.expr("count(DISTINCT code_commune) AS n_codes")
    )
    joined = join_incomes(
        median_prices(remapped, keys).join(code_counts, keys), incomes, "current_code"
    )
    return with_affordable_surface(joined).selectExpr(*keys, "n_codes", *_MEASURES)


def same_year_affordability(sales: DataFrame, yearly_incomes: DataFrame) -> DataFrame:
    """As-of join each year's prices to the latest non-null income from that year or earlier."""
    keys = ["annee", *MARKET_KEY]
    prices = median_prices(materialize(sales.select(*keys, "prix_m2")), keys)
    # Each history has one entry per year, so the as-of lookup only scans a short array.
    income_histories = (
        yearly_incomes.groupBy(
            padded_commune_code(), F.col("annee").alias("income_year")
        )
        .agg(finite_or_null(F.min_by("revenu", "src_order")).alias("revenu_median"))
        .groupBy("code_commune_insee")
        .agg(F.expr("collect_list(struct(income_year, revenu_median)) AS history"))
    )
    eligible_incomes = (
        "filter(history, e -> e.income_year <= annee AND e.revenu_median IS NOT NULL)"
    )
    return with_affordable_surface(
        resolve_income_code(prices, income_histories)
        .join(income_histories, "code_commune_insee", "left")
        .selectExpr("*", f"array_max({eligible_incomes}) AS edition")
        .selectExpr(
            *keys, "nb_ventes", "prix_m2_median", "code_commune_insee", "edition.*"
        )
    )


def affordability_by_rooms(sales: DataFrame, incomes: DataFrame) -> DataFrame:
    """Compute the median price in years of income by room count (0 is unknown, 5 is 5 or more)."""
    keys = [*MARKET_KEY, "room_class"]
    binned_sales = with_rooms(sales).selectExpr(
        *MARKET_KEY,
        "least(coalesce(rooms, 0), 5) AS room_class",
        "valeur_fonciere",
        "prix_m2",
    )
    prices = group_with_quantiles(
        materialize(binned_sales),
        keys,
        {
            "median_value": median("valeur_fonciere"),
            "prix_m2_median": median("prix_m2"),
        },
        F.expr("count(*) AS nb_ventes"),
    )
    return join_incomes(prices, incomes).selectExpr(
        *prices.columns,
        "revenu_median",
        "try_divide(median_value, revenu_median) AS years_of_income",
    )


def affordability_by_income_decile(mart: DataFrame) -> DataFrame:
    """Aggregate ranked markets by income decile (1 is lowest). Equal incomes share a decile."""
    n_lower_income = "rank() OVER (PARTITION BY type_local ORDER BY revenu_median) - 1"
    n_markets = "count(*) OVER (PARTITION BY type_local)"
    return (
        mart.selectExpr(
            "*", f"int(1 + 10 * ({n_lower_income}) DIV {n_markets}) AS decile"
        )
        .groupBy("type_local", "decile")
        .agg(
            F.expr("count(*) AS n_markets"),
            F.expr("sum(nb_ventes) AS nb_ventes"),
            F.expr("min(revenu_median) AS min_revenu"),
            F.expr("max(revenu_median) AS max_revenu"),
            # One value per commune, regardless of the number of sales.
            F.expr("median(prix_m2_median) AS median_prix_m2"),
            F.expr("median(surface_achetable_m2) AS median_surface_m2"),
        )
    )


def income_price_correlation(mart: DataFrame) -> DataFrame:
    """Correlate log price with log income per department and nationally (null department)."""
    return (
        mart.filter("revenu_median > 0")
        .selectExpr("*", "ln(revenu_median) AS x", "ln(prix_m2_median) AS y")
        .groupingSets(
            [["departement", "type_local"], ["type_local"]], "departement", "type_local"
        )
        .agg(
            F.expr("count(*) AS n_markets"),
            F.expr("stddev_pop(x) AS spread_x"),
            F.expr("stddev_pop(y) AS spread_y"),
            F.expr(
                "if(count(*) > 2 AND min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), NULL)"
                " AS covariance"
            ),
        )
        .selectExpr(
            "departement",
            "type_local",
            "n_markets",
            "try_divide(covariance, spread_x * spread_y) AS correlation",
            "try_divide(covariance, spread_x * spread_x) AS elasticity",
        )
    )
