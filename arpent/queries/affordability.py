"""Affordability queries that complement the commune ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.cleaning import clean_sales, get_clean_sales_with_commune
from arpent.operators.incomes import purchasing_power
from arpent.operators.prices import commune_prices
from arpent.operators.ranking import rank_markets
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.reports import affordability, financing, trends
from arpent.sources.tables import read_table

_SURFACE = "revenu_median, revenu_median / prix_m2_median AS surface_achetable_m2"

TOP_AFFORDABLE_COMMUNES_SQL = f"""
    SELECT departement,
           row_number() OVER (
               PARTITION BY departement
               ORDER BY surface_achetable_m2 DESC NULLS LAST, code_commune, type_local) AS place,
           code_commune, commune, type_local, nb_ventes, prix_m2_median, revenu_median,
           surface_achetable_m2
    FROM {sql.PURCHASING_POWER_ROWS} WHERE nb_ventes >= 20 QUALIFY place <= 15
"""


def top_affordable_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top 15 markets by the floor area that one year of income buys."""
    return affordability.top_affordable_communes(
        inputs.load_purchasing_power(spark, data_dir)
    )


TERRITORY_AFFORDABILITY_SQL = f"""
    WITH prices AS (
        SELECT niveau, code, type_local, count(*) AS nb_ventes, median(prix_m2) AS prix_m2_median
        FROM (SELECT type_local, prix_m2, unnest(['EPCI', 'Département', 'Région']) AS niveau,
                     unnest([code_epci, place.code_departement, code_region]) AS code
              FROM {sql.CLEANED_SALES} JOIN commune_geography AS place USING (code_commune))
        WHERE code IS NOT NULL GROUP BY ALL),
    incomes AS (
        SELECT niveau AS level, ltrim(id, '0') AS number,
               CASE WHEN isfinite(revenu) THEN revenu END AS revenu_median
        FROM territory_indicators
        QUALIFY row_number() OVER (PARTITION BY level, number ORDER BY src_order) = 1)
    SELECT prices.*, {_SURFACE}
    FROM prices LEFT JOIN incomes ON level = niveau AND number = ltrim(code, '0')
"""


def territory_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affordable floor area per group of communes (EPCI), department and region."""
    return affordability.territory_affordability(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir)),
        inputs.indicators(spark, data_dir),
        read_table(spark, data_dir, "commune_geography"),
    )


WHOLE_CITY_RANKING_SQL = f"""
    SELECT prices.*, {_SURFACE},
           rank() OVER (PARTITION BY type_local ORDER BY surface_achetable_m2 DESC) AS rang
    FROM (SELECT parent_code, type_local, count(*) AS nb_ventes, median(prix_m2) AS prix_m2_median
          FROM {sql.CLEANED_SALES} GROUP BY ALL) AS prices
    JOIN {sql.INCOMES} ON code_commune_insee = parent_code
    WHERE revenu_median IS NOT NULL AND nb_ventes >= 20
"""


def whole_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets with the districts of Paris, Lyon and Marseille rolled up to city level."""
    sales = get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    return affordability.whole_city_ranking(sales, inputs.load_incomes(spark, data_dir))


MERGED_COMMUNE_AFFORDABILITY_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT code_avant, first(code_apres ORDER BY date_effet DESC, code_apres) AS code_apres
        FROM commune_mergers WHERE code_avant <> code_apres GROUP BY code_avant),
    reached AS (
        SELECT code_avant AS code_commune, code_apres AS code FROM links
        UNION
        SELECT code_commune, code_apres FROM reached JOIN links ON code_avant = code),
    incomes AS {sql.INCOMES},
    prices AS (
        SELECT coalesce(code, code_commune) AS current_code, type_local,
               count(DISTINCT code_commune) AS n_codes, count(*) AS nb_ventes,
               median(prix_m2) AS prix_m2_median
        FROM {sql.CLEANED_SALES}
        LEFT JOIN (SELECT * FROM reached ANTI JOIN links ON code_avant = code) USING (code_commune)
        WHERE code_commune IS NOT NULL GROUP BY ALL)
    SELECT prices.*, incomes.revenu_median,
           incomes.revenu_median / prix_m2_median AS surface_achetable_m2
    FROM prices
    LEFT JOIN incomes AS own ON own.code_commune_insee = current_code
    LEFT JOIN incomes ON incomes.code_commune_insee
                         = coalesce(own.code_commune_insee, {sql.parent_commune_sql("current_code")})
"""


def merged_commune_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affordable floor area after mapping former commune codes to current ones."""
    return affordability.merged_commune_affordability(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir)),
        inputs.load_incomes(spark, data_dir),
        read_table(spark, data_dir, "commune_mergers"),
    )


SAME_YEAR_AFFORDABILITY_SQL = f"""
    WITH editions AS (
        SELECT {sql.zero_pad_sql("id", 5)} AS code, annee AS income_year, revenu AS revenu_median
        FROM income_editions
        QUALIFY row_number() OVER (PARTITION BY code, annee ORDER BY src_order) = 1),
    prices AS (
        SELECT annee, {sql.MARKET}, nb_ventes, prix_m2_median,
               CASE WHEN code_commune IN (SELECT code FROM editions) THEN code_commune
                    ELSE {sql.parent_commune_sql("code_commune")} END AS code_commune_insee
        FROM {sql.prices(sql.CLEANED_SALES, "annee,")})
    SELECT prices.*, income_year, {_SURFACE}
    FROM prices ASOF LEFT JOIN (SELECT * FROM editions WHERE isfinite(revenu_median))
        ON code_commune_insee = code AND annee >= income_year
"""


def same_year_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each year's prices to the latest income available as of that year."""
    sales = get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    editions = read_table(spark, data_dir, "income_editions")
    return affordability.same_year_affordability(sales, editions)


AFFORDABILITY_BY_ROOMS_SQL = f"""
    SELECT classes.*, revenu_median, median_value / nullif(revenu_median, 0) AS years_of_income
    FROM (SELECT {sql.MARKET}, if(rooms > 5, 5, coalesce(rooms, 0)) AS room_class,
                 count(*) AS nb_ventes, median(valeur) AS median_value,
                 median(prix_m2) AS prix_m2_median
          FROM {sql.CLEANED_SALES} GROUP BY ALL) AS classes
    JOIN {sql.PURCHASING_POWER_ROWS} USING ({sql.MARKET})
"""


def affordability_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median dwelling price in years of income, per market and room count."""
    sales = get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    return affordability.affordability_by_rooms(
        sales, inputs.load_incomes(spark, data_dir)
    )


BORROWING_CAPACITY_SQL = f"""
    WITH loan AS (
        SELECT sum(0.35 / 12 / pow(1 + 0.035 / 12, payment)) AS per_income
        FROM generate_series(1, 300) AS payments(payment))
    SELECT {sql.MARKET}, nb_ventes, budget, avg((valeur <= budget)::int) AS share_within_budget,
           prix_m2_median, budget / prix_m2_median AS financed_surface_m2
    FROM (SELECT *, revenu_median * (SELECT per_income FROM loan) / (1 + 0.075 - 0.1) AS budget
          FROM {sql.PURCHASING_POWER_ROWS} WHERE revenu_median IS NOT NULL)
    JOIN {sql.CLEANED_SALES} USING ({sql.MARKET}) GROUP BY ALL
"""


def borrowing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate what a median-income household can buy in each market with a standard mortgage."""
    sales = get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    return financing.borrowing_capacity(sales, inputs.load_incomes(spark, data_dir))


AFFORDABILITY_BY_INCOME_DECILE_SQL = f"""
    WITH mart AS {sql.MART}
    SELECT type_local, decile, count(*) AS n_markets, sum(nb_ventes)::bigint AS nb_ventes,
           min(revenu_median) AS min_revenu, max(revenu_median) AS max_revenu,
           median(prix_m2_median) AS median_prix_m2,
           median(surface_achetable_m2) AS median_surface_m2
    FROM (SELECT *, (SELECT 1 + 10 * count_if(other.revenu_median < mart.revenu_median) // count(*)
                     FROM mart AS other WHERE other.type_local = mart.type_local)::int AS decile
          FROM mart)
    GROUP BY ALL
"""


def affordability_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prices and affordable floor area of ranked markets by income decile."""
    return affordability.affordability_by_income_decile(inputs.mart(spark, data_dir))


INCOME_PRICE_CORRELATION_SQL = f"""
    SELECT departement, type_local, n_markets, if(defined, correlation, NULL) AS correlation,
           if(defined, elasticity, NULL) AS elasticity
    FROM (SELECT departement, type_local, count(*) AS n_markets,
                 corr(ln(prix_m2_median), ln(revenu_median)) AS correlation,
                 regr_slope(ln(prix_m2_median), ln(revenu_median)) AS elasticity,
                 count(*) >= 3 AND count(DISTINCT revenu_median) > 1
                               AND count(DISTINCT prix_m2_median) > 1 AS defined
          FROM {sql.MART} WHERE revenu_median > 0 GROUP BY type_local, ROLLUP (departement))
"""


def income_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between commune prices and incomes, per department and nationally."""
    return affordability.income_price_correlation(inputs.mart(spark, data_dir))


YEARLY_RANK_MOVERS_SQL = f"""
    WITH mart AS {sql.YEARLY_MART}
    SELECT annee, {sql.MARKET}, now.rang_surface_achetable_idf AS rang,
           was.rang_surface_achetable_idf AS previous_rang,
           CASE WHEN previous_rang IS NULL THEN 'entered' WHEN rang IS NULL THEN 'left'
                ELSE ['up', 'same', 'down'][2 + sign(rang - previous_rang)] END AS movement,
           now.prix_m2_median / was.prix_m2_median AS price_ratio
    FROM mart AS now
    FULL JOIN (SELECT * REPLACE (annee + 1 AS annee) FROM mart) AS was USING (annee, {sql.MARKET})
    WHERE annee IN (SELECT annee FROM mutation_lines)
      AND annee - 1 IN (SELECT annee FROM mutation_lines)
"""


def yearly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's year-over-year rank movement, including entries and exits."""
    lines = inputs.lines(spark, data_dir)
    group_by = ["annee"]
    prices = commune_prices(clean_sales(lines), group_by)
    mart = rank_markets(
        purchasing_power(prices, inputs.load_incomes(spark, data_dir), group_by),
        per=group_by,
    )
    return trends.yearly_rank_movers(mart, lines.select("annee").distinct())
