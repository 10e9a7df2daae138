"""Data quality checks and audits of the cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.operators import quality
from arpent.operators.cleaning import validate_sales, summarise_sales
from arpent.operators.ranking import filter_rankable_markets
from arpent.plans.ingest import quarantine
from arpent.plans.mart import ONE_ROW_PER_MARKET
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.reports import cleaning
from arpent.rules import DEFAULT_RULES, SALE_NATURE
from arpent.schemas import TRANSACTION_HEADERS
from arpent.sources.tables import read_table

CHECK_NOT_NULL_SQL = f"""
    SELECT annee, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
           min(src_order) FILTER (cell IS NULL) AS first_src_order, count(*) = count(cell) AS passed
    FROM mutation_lines
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(TRANSACTION_HEADERS.values())}))
    GROUP BY ALL
"""


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each of the twelve required columns, per year."""
    return quality.null_counts(
        inputs.lines(spark, data_dir), list(TRANSACTION_HEADERS.values())
    )


CHECK_ACCEPTED_VALUES_SQL = """
    SELECT 'type_local' AS column_name, type_local AS found_value, count(*) AS n_rows
    FROM mutation_lines WHERE type_local NOT IN ('Appartement', 'Maison', 'Dépendance') GROUP BY ALL
    UNION ALL
    SELECT 'nature_mutation', nature_mutation, count(*)
    FROM mutation_lines WHERE nature_mutation <> 'Vente' GROUP BY ALL
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premises types and transaction types that the cleaning rules do not accept."""
    accepted_types = (*DEFAULT_RULES.dwelling_types, DEFAULT_RULES.tolerated_type)
    checks = [
        quality.AcceptedValues("type_local", accepted_types),
        quality.AcceptedValues("nature_mutation", (SALE_NATURE,)),
    ]
    return quality.unaccepted_values(inputs.lines(spark, data_dir), checks)


CHECK_UNIQUE_KEY_SQL = f"""
    SELECT code_commune, type_local, count(*) AS nb_lignes
    FROM {sql.MART} GROUP BY ALL HAVING nb_lignes > 1
"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (commune, type) ranking keys caused by inconsistent department codes."""
    return ONE_ROW_PER_MARKET.violations(
        filter_rankable_markets(inputs.load_purchasing_power(spark, data_dir))
    )


_SALE_REASON = """
    CASE WHEN n_dwellings = 0 THEN 'no_dwelling' WHEN n_dwellings > 1 THEN 'several_dwellings'
         WHEN n_other > 0 THEN 'other_premises' WHEN n_measured = 0 THEN 'bad_surface'
         WHEN valeur / total_surface < 500 THEN 'below_band'
         WHEN valeur / total_surface > 15000 THEN 'above_band' END
"""

QUARANTINE_REJECTED_LINES_SQL = f"""
    SELECT src_order, annee, departement,
           CASE WHEN departement IS NULL THEN 'no_department'
                WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'not_a_sale'
                WHEN first_line IS NULL THEN 'bad_value' ELSE sale_reason END AS reason
    FROM {sql.TYPED_LINES}
    LEFT JOIN (SELECT src_order, first_line FROM {sql.SALE_LINES}) USING (src_order)
    LEFT JOIN (SELECT first_line, {_SALE_REASON} AS sale_reason FROM {sql.SALES}) USING (first_line)
    WHERE reason IS NOT NULL
"""


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected lines and read them back with their rejection reasons."""
    rejected = quarantine(inputs.lines(spark, data_dir), inputs.create_store(spark))
    return rejected.select("src_order", "annee", "departement", "reason")


CLEANING_FUNNEL_SQL = f"""
    SELECT departement, count(*) AS lignes_brutes,
           count(*) FILTER (nature_mutation = 'Vente') AS lignes_ventes,
           count(*) FILTER (src_order IN (SELECT first_line FROM {sql.SALE_LINES})) AS mutations,
           count(*) FILTER (
               src_order IN (SELECT src_order FROM {sql.single_dwellings_sql("mutation_lines")})
           ) AS mutations_logement_unique,
           count(*) FILTER (src_order IN (SELECT src_order FROM {sql.PRICED_SALES}))
               AS ventes_avant_outliers,
           count(*) FILTER (src_order IN (SELECT src_order FROM {sql.CLEANED_SALES})) AS ventes_finales
    FROM {sql.TYPED_LINES} WHERE departement IS NOT NULL GROUP BY departement
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each cleaning step, per department."""
    return cleaning.cleaning_funnel(
        validate_sales(summarise_sales(inputs.lines(spark, data_dir)))
    )


PRICE_BAND_IMPACT_SQL = f"""
    SELECT {sql.MARKET}, count(*) FILTER (prix_m2 < 500) AS n_below,
           count(*) FILTER (prix_m2 BETWEEN 500 AND 15000) AS n_within,
           count(*) FILTER (prix_m2 > 15000) AS n_above, median(prix_m2) AS median_all,
           median(prix_m2) FILTER (prix_m2 BETWEEN 500 AND 15000) AS median_within
    FROM {sql.PRICED_SALES} WHERE code_commune IS NOT NULL GROUP BY ALL
"""


def price_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales outside the price band per market, and compare medians with and without them."""
    return cleaning.price_band_impact(inputs.lines(spark, data_dir))


LINE_PRICE_BIAS_SQL = f"""
    SELECT {sql.MARKET}, n_lines, line_mean, line_median, coalesce(nb_ventes, 0) AS nb_ventes,
           prix_m2_moyen, prix_m2_median, line_mean / prix_m2_moyen AS mean_ratio
    FROM (SELECT {sql.MARKET}, count(*) AS n_lines, avg(valeur / surface) AS line_mean,
                 median(valeur / surface) AS line_median
          FROM {sql.SALE_LINES}
          WHERE {sql.IS_DWELLING} AND code_commune IS NOT NULL AND surface > 0
            AND valeur / surface BETWEEN 500 AND 15000
          GROUP BY ALL)
    LEFT JOIN {sql.PRICES} USING ({sql.MARKET})
"""


def line_price_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line-level prices with those of reconstructed sales, per market."""
    return cleaning.line_price_bias(inputs.lines(spark, data_dir))


COLLAPSED_TWIN_DWELLINGS_SQL = f"""
    SELECT src_order, departement, code_commune, n_lots, prix_m2,
           prix_m2 / n_lots AS prix_m2_per_lot
    FROM {sql.CLEANED_SALES}
    JOIN (SELECT first_line, count(DISTINCT no_lot) AS n_lots FROM {sql.SALE_LINES}
          WHERE type_local = 'Appartement' GROUP BY ALL) USING (first_line)
    WHERE type_local = 'Appartement' AND n_lots >= 2
"""


def collapsed_twin_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean sales in which identical flats on different lots were deduplicated into one."""
    return cleaning.collapsed_twin_dwellings(inputs.lines(spark, data_dir))


SPLIT_SALE_SUSPECTS_SQL = f"""
    SELECT annee, departement, date_mutation, no_disposition, valeur,
           count(DISTINCT code_commune) AS n_communes, min(code_commune) AS first_code_commune,
           count(*) AS n_sales,
           count(*) FILTER (first_line IN (SELECT first_line FROM {sql.CLEANED_SALES})) AS n_clean
    FROM {sql.SALES}
    WHERE date_mutation IS NOT NULL AND no_disposition IS NOT NULL AND code_commune IS NOT NULL
    GROUP BY annee, departement, date_mutation, no_disposition, valeur HAVING n_communes >= 2
"""


def split_sale_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely multi-commune transactions whose full price was attributed to each commune."""
    return cleaning.split_sale_suspects(inputs.lines(spark, data_dir))


COMMUNE_NAME_CONFLICTS_SQL = f"""
    WITH pairs AS (
        SELECT code_commune, commune, count(*) AS n_lines FROM {sql.TYPED_LINES}
        WHERE code_commune IS NOT NULL AND commune IS NOT NULL GROUP BY ALL)
    SELECT * FROM pairs
    JOIN (SELECT code_commune, count(*) AS n_names FROM pairs GROUP BY ALL) USING (code_commune)
    JOIN (SELECT commune, count(*) AS n_codes FROM pairs GROUP BY ALL) USING (commune)
    WHERE n_names > 1 OR n_codes > 1
"""


def commune_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commune codes with multiple names, and names with multiple codes."""
    return cleaning.commune_name_conflicts(inputs.lines(spark, data_dir))


RELEASE_DIFF_SQL = f"""
    SELECT was.src_order AS old_src_order, now.src_order AS new_src_order,
           CASE WHEN was.src_order IS NULL THEN 'added' WHEN now.src_order IS NULL THEN 'removed'
                ELSE 'changed' END AS outcome,
           coalesce(was.annee, now.annee) AS annee,
           coalesce(was.departement, now.departement) AS departement,
           coalesce(was.code_commune, now.code_commune) AS code_commune,
           was.prix_m2 AS old_prix_m2, now.prix_m2 AS new_prix_m2
    FROM (SELECT * FROM {sql.CLEANED_SALES} SEMI JOIN {sql.typed_lines_sql("reissued_lines")} USING (departement)) was
    FULL JOIN {sql.clean_sales_sql("reissued_lines")} AS now ON {sql.null_safe_equal_sql("was", "now", sql.SALE_KEY)}
    WHERE NOT ({sql.null_safe_equal_sql("was", "now", "type_local, surface")})
"""


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sales added, removed or changed by the reissued lines."""
    reissued = read_table(spark, data_dir, "reissued_lines")
    return cleaning.release_diff(inputs.lines(spark, data_dir), reissued)


def audit_sample_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of up to 50 randomly sampled sales per department, for manual review."""
    return cleaning.audit_sample(inputs.lines(spark, data_dir))
