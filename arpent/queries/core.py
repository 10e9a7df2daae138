"""Core pipeline queries, one for each stage from raw lines to the ranking mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.functions.geography import parent_code
from arpent.operators import cleaning
from arpent.operators.composition import with_mutation_id, sale_composition
from arpent.operators.lines import (
    type_lines,
    with_commune_code,
    with_rooms,
    with_sale_date,
)
from arpent.plans import mart
from arpent.plans.purchasing import store_purchasing_power
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.scratch import create_scratch_folder
from arpent.sources.datasets import Store
from arpent.sources.extract import read_extract, write_extract
from arpent.sources.warehouse import Warehouse

TYPED_LINES_SQL = f"""
    SELECT src_order, valeur, surface, departement, code_commune, parent_code, sale_date, rooms
    FROM {sql.TYPED_LINES}
"""


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields, geographic codes, sale date and room count of each raw line."""
    typed_df = with_rooms(
        with_sale_date(with_commune_code(type_lines(inputs.lines(spark, data_dir))))
    )
    return typed_df.withColumn(
        "parent_code", parent_code(F.col("code_commune"))
    ).selectExpr(
        "src_order",
        "valeur",
        "surface",
        "departement",
        "code_commune",
        "parent_code",
        "sale_date",
        "rooms",
    )


REBUILD_SALES_SQL = f"""
    SELECT annee, departement,
           row_number() OVER (PARTITION BY annee, departement
                              ORDER BY date_mutation, no_disposition, valeur, code_commune_dvf) - 1
               AS mutation_id,
           date_mutation, no_disposition, valeur, code_commune_dvf, n_lines, n_dwellings,
           n_outbuildings, n_other, n_dwellings = 1 AND n_other = 0 AS single_dwelling
    FROM {sql.SALES}
"""


def rebuild_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its ID and composition, including sales that cleaning drops."""
    return with_mutation_id(sale_composition(inputs.lines(spark, data_dir))).selectExpr(
        "annee",
        "departement",
        "mutation_id",
        "date_mutation",
        "no_disposition",
        "valeur",
        "code_commune_dvf",
        "n_lines",
        "n_dwellings",
        "n_outbuildings",
        "n_other",
        "single_dwelling",
    )


CLEAN_SALES_SQL = f"SELECT {', '.join(schemas.parse_schema(schemas.CLEAN_SALES))} FROM {sql.CLEANED_SALES}"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return one priced row per single-dwelling sale, partitioned by department and year."""
    dataset = inputs.create_store(spark).clean_sales
    dataset.replace(cleaning.clean_sales(inputs.lines(spark, data_dir)))
    return dataset.read()


COMMUNE_PRICES_SQL = f"SELECT * FROM {sql.PRICES}"


def commune_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, mean price and median price per commune and dwelling type.

    The result is read back from a dataset partitioned by department.
    """
    return _create_store_with_prices(spark, data_dir).prices.read()


COMMUNE_INCOMES_SQL = f"SELECT * FROM {sql.INCOMES}"


def commune_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per commune code with its name and median income."""
    return inputs.load_incomes(spark, data_dir)


PURCHASING_POWER_SQL = f"SELECT * FROM {sql.PURCHASING_POWER_ROWS}"


def purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored prices to incomes and compute the affordable floor area.

    The result is read back from a dataset partitioned by department.
    """
    store = _create_store_with_prices(spark, data_dir)
    store_purchasing_power(store, inputs.indicators(spark, data_dir))
    return store.purchasing_power.read()


RANKING_MART_SQL = f"SELECT * FROM {sql.MART}"


def ranking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart table of markets ranked by affordable floor area."""
    return _create_warehouse_with_mart(spark, data_dir).table(mart.MART_TABLE)


MART_QUALITY_CHECKS_SQL = f"""
    WITH staging AS {sql.PURCHASING_POWER_ROWS}, mart AS {sql.mart("staging")},
    models AS (SELECT 'staging' AS model, * FROM staging
               UNION ALL BY NAME SELECT 'mart' AS model, * FROM mart),
    checks AS (
        SELECT model, 'not_null' AS check_name,
               unnest(['departement', 'code_commune', 'type_local'] || measures) AS column_name
        FROM (VALUES ('staging', ['nb_ventes']),
                     ('mart', ['prix_m2_median', 'revenu_median', 'surface_achetable_m2']))
             AS declared(model, measures)
        UNION ALL VALUES ('staging', 'accepted_values', 'type_local'),
                         ('mart', 'accepted_values', 'type_local'),
                         ('mart', 'unique', 'code_commune,type_local')),
    failures AS (
        SELECT model, 'not_null' AS check_name, column_name
        FROM (UNPIVOT (SELECT model, COLUMNS(* EXCLUDE model) IS NULL FROM models)
              ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE is_missing)
        WHERE is_missing
        UNION ALL SELECT model, 'accepted_values', 'type_local' FROM models
                  WHERE NOT {sql.IS_DWELLING} GROUP BY model, type_local
        UNION ALL SELECT 'mart', 'unique', 'code_commune,type_local' FROM mart
                  GROUP BY code_commune, type_local HAVING count(*) > 1)
    SELECT checks.*, (SELECT count(*) FROM models WHERE model = checks.model) AS n_rows,
           count(failures.model) AS n_failures, count(failures.model) = 0 AS passed
    FROM checks LEFT JOIN failures USING (model, check_name, column_name)
    GROUP BY checks.model, checks.check_name, checks.column_name
"""


def mart_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check on the staging view and the mart table."""
    return _create_warehouse_with_mart(spark, data_dir).table(mart.CHECKS_TABLE)


EXPORT_DASHBOARD_EXTRACT_SQL = RANKING_MART_SQL


def export_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart as a CSV extract and read it back."""
    extract_dir = create_scratch_folder(spark, "dashboard")
    write_extract(inputs.mart(spark, data_dir), extract_dir, mart.MART_TABLE)
    return read_extract(spark, extract_dir, mart.MART_TABLE, schemas.MART)


def _create_store_with_prices(spark: SparkSession, data_dir: str) -> Store:
    """Create a store populated with commune prices for all departments."""
    store = inputs.create_store(spark)
    store.prices.replace(inputs.prices(spark, data_dir))
    return store


def _create_warehouse_with_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_warehouse(spark)
    warehouse.replace_table(
        mart.SOURCE_TABLE, inputs.load_purchasing_power(spark, data_dir)
    )
    mart.build_mart(warehouse)
    return warehouse
