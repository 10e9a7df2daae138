"""Coverage queries for the indicators, the feed and the sales excluded from the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.reports import coverage
from arpent.sources.tables import read_table

GEO_LEVEL_COUNTS_SQL = """
    SELECT niveau, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, niveau) AS place
    FROM territory_indicators WHERE niveau IS NOT NULL GROUP BY niveau
"""


def geo_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicator rows at each geographic level."""
    return coverage.geo_level_counts(inputs.indicators(spark, data_dir))


PREVIEW_COMMUNE_INCOMES_SQL = """
    SELECT departement, row_number() OVER (PARTITION BY departement ORDER BY src_order) AS place,
           id, nom, revenu, count(*) OVER (PARTITION BY departement) AS n_communes
    FROM (SELECT DISTINCT code_departement AS departement FROM commune_geography)
    JOIN territory_indicators ON starts_with(id, departement) AND niveau = 'Commune'
    QUALIFY place <= 20
"""


def preview_commune_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's first 20 commune indicator rows and its total commune row count."""
    geography = read_table(spark, data_dir, "commune_geography")
    departments = geography.selectExpr("code_departement AS departement")
    return coverage.preview_commune_incomes(
        inputs.indicators(spark, data_dir), departments
    )


JOIN_MATCH_RATE_SQL = f"""
    SELECT departement, count(*) AS n_rows, count(revenu_median) AS n_matched,
           avg((revenu_median IS NOT NULL)::int) AS match_rate,
           bool_and(revenu_median IS NOT NULL) AS all_matched
    FROM {sql.PURCHASING_POWER_ROWS} GROUP BY departement
"""


def join_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of markets matched to an income in each department."""
    return coverage.join_match_rate(inputs.load_purchasing_power(spark, data_dir))


UNMATCHED_COMMUNES_SQL = f"""
    SELECT *,
        CASE WHEN code_commune_insee IN (SELECT code_commune_insee FROM {sql.INCOMES})
             THEN 'income_missing'
             WHEN code_commune_insee IN (SELECT {sql.zero_pad_sql("id", 5)} FROM territory_indicators)
             THEN 'other_level'
             WHEN code_commune_insee IN (
                 SELECT code_avant FROM commune_mergers WHERE code_avant <> code_apres)
             THEN 'merged' ELSE 'unknown' END AS reason
    FROM (SELECT code_commune, code_commune_insee, sum(nb_ventes)::bigint AS nb_ventes
          FROM {sql.PURCHASING_POWER_ROWS} WHERE revenu_median IS NULL GROUP BY ALL)
"""


def unmatched_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communes that have sales but no matching income, with the reason for each."""
    return coverage.unmatched_communes(
        inputs.load_purchasing_power(spark, data_dir),
        inputs.indicators(spark, data_dir),
        read_table(spark, data_dir, "commune_mergers"),
    )


MIN_SALES_SENSITIVITY_SQL = f"""
    WITH markets AS {sql.PURCHASING_POWER_ROWS}
    SELECT min_ventes, types.type_local, count(nb_ventes) AS n_ranked,
           coalesce(sum(nb_ventes), 0) / total AS sales_share,
           median(surface_achetable_m2) AS median_surface_m2,
           max(surface_achetable_m2) AS best_surface_m2,
           first(code_commune ORDER BY surface_achetable_m2 DESC, code_commune) AS best_code_commune
    FROM (SELECT type_local, sum(nb_ventes) AS total,
                 unnest([1, 5, 10, 20, 30, 50, 100]) AS min_ventes
          FROM markets GROUP BY type_local) AS types
    LEFT JOIN markets ON markets.type_local = types.type_local AND nb_ventes >= min_ventes
                     AND revenu_median IS NOT NULL
    GROUP BY min_ventes, types.type_local, total
"""


def min_sales_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranking coverage and the top-ranked market across minimum sales thresholds."""
    return coverage.min_sales_sensitivity(inputs.load_purchasing_power(spark, data_dir))


PUBLICATION_DELAYS_SQL = f"""
    SELECT departement, count(*) AS n_sales, count(*) FILTER (to_first < to_last) AS n_piecemeal,
           median(to_first) AS median_days_to_first, median(to_last) AS median_days_to_last,
           quantile_cont(to_last, 0.95) AS p95_days_to_last
    FROM (SELECT first_line, departement, min({sql.DELAY_DAYS}) AS to_first,
                 max({sql.DELAY_DAYS}) AS to_last
          FROM {sql.sale_lines_sql("mutation_feed")} WHERE sale_date IS NOT NULL GROUP BY ALL)
    GROUP BY departement
"""


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between a sale and its lines appearing in the feed, per department."""
    return coverage.publication_delays(read_table(spark, data_dir, "mutation_feed"))
