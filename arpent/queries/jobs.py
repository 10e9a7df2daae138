"""End-to-end batch jobs, each returning its persisted output."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators.cleaning import clean_sales
from arpent.operators.incomes import purchasing_power
from arpent.operators.lines import with_department
from arpent.operators.prices import commune_prices
from arpent.plans import purchasing
from arpent.plans.backfill import YearlyRankings
from arpent.plans.ingest import ingest, ingest_files
from arpent.plans.merge import IncomeDimension, SalesLedger
from arpent.plans.publish import inventory, load_tables, publish
from arpent.plans.reconcile import reconcile
from arpent.plans.run import AffordabilityRun
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.reports.prices import yearly_totals
from arpent.scratch import materialize
from arpent.session import SMALL_SPLIT_SETTINGS, run_concurrently, sizes_at_most
from arpent.sources.indicators import read_indicators
from arpent.sources.tables import read_table, table_path

_DELIVERED_PRICES = sql.prices(sql.clean_sales_sql(sql.DELIVERED_LINES))
_REVISED_INCOMES = sql.incomes_sql(sql.REVISED_INDICATORS)

AFFORDABILITY_FULL_RUN_SQL = f"SELECT * FROM {sql.mart(sql.purchasing_power_sql(_DELIVERED_PRICES, _REVISED_INCOMES))}"


def affordability_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from source text files to the mart for all departments and years."""
    transactions_dir, indicators_dir = run_concurrently(
        spark,
        lambda: inputs.restore_transaction_files(spark, data_dir),
        lambda: inputs.restore_indicator_file(spark, data_dir),
    )
    settings = inputs.create_run_settings(spark, departments=None, years=None)
    run = AffordabilityRun.from_files(spark, transactions_dir, indicators_dir, settings)
    run.execute()
    return run.mart()


_REGIONAL_SALES = f"""(
    SELECT * FROM {sql.CLEANED_SALES}
    WHERE annee = 2025 AND departement IN ('75', '77', '78', '91', '92', '93', '94', '95'))"""

REGIONAL_RUN_SQL = f"SELECT * FROM {sql.mart(sql.purchasing_power_sql(sql.prices(_REGIONAL_SALES), sql.INCOMES))}"


def regional_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with its default settings: the Paris region for a single year."""
    lines = inputs.lines(spark, data_dir)
    indicators = inputs.indicators(spark, data_dir)
    run = AffordabilityRun(lines, indicators, inputs.create_run_settings(spark))
    run.execute()
    return run.mart()


INGEST_TRANSACTION_FILES_SQL = f"SELECT * FROM {_DELIVERED_PRICES}"


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transaction files and return the stored commune prices."""
    store = inputs.create_store(spark)
    ingest_files(inputs.restore_transaction_files(spark, data_dir), store)
    return store.prices.read()


_STATED_YEAR = 2025
_STATED_LINES = (
    f"(SELECT * REPLACE ({_STATED_YEAR} AS annee) FROM {sql.DELIVERED_LINES})"
)

STATED_YEAR_INGEST_SQL = f"""
    SELECT departement, annee, type_local, count(*) AS nb_ventes,
           sum(valeur_fonciere) AS total_value, median(prix_m2) AS prix_m2_median
    FROM (SELECT * FROM {sql.CLEANED_SALES} ANTI JOIN {sql.typed_lines_sql(_STATED_LINES)} USING (departement, annee)
          UNION ALL BY NAME SELECT * FROM {sql.clean_sales_sql(_STATED_LINES)})
    GROUP BY ALL
"""


def stated_year_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all transaction files as year 2025 into a populated store and return yearly totals."""
    store = inputs.create_store(spark)
    _, transactions_dir = run_concurrently(
        spark,
        lambda: store.clean_sales.replace(clean_sales(inputs.lines(spark, data_dir))),
        lambda: inputs.restore_transaction_files(spark, data_dir),
    )
    ingest_files(transactions_dir, store, stated_year=_STATED_YEAR)
    return yearly_totals(store.clean_sales.read())


PUBLISH_TO_LAKE_SQL = f"""
    SELECT 'clean_sales' AS dataset, departement, annee, count(*) AS n_rows, count(*) AS nb_ventes
    FROM {sql.CLEANED_SALES} GROUP BY ALL
    UNION ALL
    SELECT 'prix_commune', departement, NULL, count(*), sum(nb_ventes)::bigint
    FROM {sql.PRICES} GROUP BY departement
    UNION ALL
    SELECT 'pouvoir_achat', departement, NULL, count(*), sum(nb_ventes)::bigint
    FROM {sql.PURCHASING_POWER_ROWS} GROUP BY departement
"""


def publish_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three datasets twice to exercise idempotency and return the lake inventory."""
    work_store = inputs.create_store(spark)
    lake = inputs.create_store(spark)
    with sizes_at_most(spark, SMALL_SPLIT_SETTINGS):
        sales = materialize(clean_sales(inputs.lines(spark, data_dir)))
    incomes = inputs.load_incomes(spark, data_dir)
    run_concurrently(
        spark,
        lambda: work_store.clean_sales.replace(sales),
        lambda: inputs.store_aggregates(
            work_store, purchasing_power(commune_prices(sales), incomes)
        ),
    )
    publish(work_store, lake)
    publish(work_store, lake)
    return inventory(lake)


LOAD_WAREHOUSE_TABLES_SQL = f"""
    SELECT 'pouvoir_achat' AS table_name, * FROM {sql.PURCHASING_POWER_ROWS}
    UNION ALL BY NAME
    SELECT 'prix_commune' AS table_name, * FROM {sql.PRICES}
"""


def load_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both warehouse tables from the lake twice to exercise idempotency and return their rows."""
    lake = inputs.create_store(spark)
    warehouse = inputs.create_warehouse(spark)
    inputs.store_aggregates(lake, inputs.load_purchasing_power(spark, data_dir))
    load_tables(lake, warehouse)
    load_tables(lake, warehouse)
    purchasing_power_df, prices_df = (
        warehouse.table(name).select(F.lit(name).alias("table_name"), "*")
        for name in ("pouvoir_achat", "prix_commune")
    )
    return purchasing_power_df.unionByName(prices_df, allowMissingColumns=True)


RERUN_DEPARTMENTS_SQL = f"SELECT * FROM {sql.PURCHASING_POWER_AFTER_RELEASE}"


def rerun_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, rerun it in place on a partial release and return purchasing power."""
    settings = inputs.create_run_settings(spark, departments=None, years=None)
    indicators = inputs.indicators(spark, data_dir)
    lines = inputs.lines(spark, data_dir)
    reissued_lines = read_table(spark, data_dir, "reissued_lines")
    initial_result = AffordabilityRun(lines, indicators, settings).execute()
    department_rows = (
        with_department(reissued_lines)
        .select("departement")
        .dropna()
        .distinct()
        .collect()
    )
    departments = {
        *initial_result.departments,
        *(row.departement for row in department_rows),
    }
    rerun = AffordabilityRun(
        reissued_lines, indicators, replace(settings, departments=departments)
    )
    rerun.execute()
    return rerun.warehouse.table("pouvoir_achat")


def _reconciliation_sql(name: str, schema: str, working: str, lake: str) -> str:
    """Build SQL that flags whether each working or lake row has a match on the other side."""
    column_types = schemas.parse_schema(schema)
    match_condition = " AND ".join(
        (
            f"(a.{c} IS NOT DISTINCT FROM b.{c} OR abs(a.{c} - b.{c}) <= 1e-9 * abs(a.{c}))"
            if dtype == "double"
            else f"a.{c} IS NOT DISTINCT FROM b.{c}"
        )
        for c, dtype in column_types.items()
        if c != "src_order"
    )
    year_expr = "annee" if "annee" in column_types else "NULL"
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, departement, {year_expr} AS annee,
                   {left == working} AS working, EXISTS (FROM {right} AS b WHERE {match_condition}) AS matched
            FROM {left} AS a""" for left, right in ((working, lake), (lake, working))
    )


RECONCILE_LAKE_SQL = f"""
    WITH old_sales AS {sql.CLEANED_SALES}, reissued AS {sql.clean_sales_sql("reissued_lines")},
    released AS {sql.typed_lines_sql("reissued_lines")},
    emptied AS (SELECT departement FROM released EXCEPT SELECT departement FROM reissued),
    new_sales AS (
        SELECT * FROM old_sales ANTI JOIN released USING (departement, annee)
                                ANTI JOIN emptied USING (departement)
        UNION ALL SELECT * FROM reissued),
    old_power AS {sql.PURCHASING_POWER_ROWS}, new_power AS {sql.PURCHASING_POWER_AFTER_RELEASE}
    SELECT dataset, departement, annee, count(*) FILTER (working) AS n_working,
           count(*) FILTER (NOT working) AS n_lake,
           count(*) FILTER (working AND NOT matched) AS n_unpublished,
           count(*) FILTER (NOT working AND NOT matched) AS n_outdated,
           CASE WHEN bool_and(working) THEN 'missing' WHEN NOT bool_or(working) THEN 'orphaned'
                WHEN bool_and(matched) THEN 'current' ELSE 'stale' END AS status
    FROM ({_reconciliation_sql("clean_sales", schemas.CLEAN_SALES, "new_sales", "old_sales")} UNION ALL
          {_reconciliation_sql("prix_commune", schemas.PRICES, "new_power", "old_power")} UNION ALL
          {_reconciliation_sql("pouvoir_achat", schemas.PURCHASING_POWER, "new_power", "old_power")})
    GROUP BY dataset, departement, annee
"""


def reconcile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run, process a new release without publishing it, and reconcile the two stores."""
    work_store = inputs.create_store(spark)
    lake = inputs.create_store(spark)
    indicators = inputs.indicators(spark, data_dir)

    def process_release(table_name: str) -> None:
        coverage = ingest(read_table(spark, data_dir, table_name), work_store)
        purchasing.store_purchasing_power(work_store, indicators, coverage.departments)

    process_release("mutation_lines")
    publish(work_store, lake)
    process_release("reissued_lines")
    return reconcile(work_store, lake)


RESUME_STOPPED_RUN_SQL = f"SELECT * FROM {sql.MART}"


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure midway through writing purchasing power, resume and return the mart."""
    lines = inputs.lines(spark, data_dir)
    indicators = inputs.indicators(spark, data_dir)
    settings = inputs.create_run_settings(
        spark, departments=None, years=None, run_id="drill"
    )
    source_paths = [
        table_path(data_dir, name)
        for name in ("mutation_lines", "territory_indicators")
    ]
    with suppress(_SimulatedFailure):
        _FailingRun(lines, indicators, settings, source_paths).execute()
    resumed_run = AffordabilityRun(lines, indicators, settings, source_paths)
    resumed_run.execute()
    return resumed_run.mart()


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in ``resume_stopped_run``."""


class _FailingRun(AffordabilityRun):
    def store_purchasing_power(self, departments: Sequence[str]) -> None:
        super().store_purchasing_power(departments[: len(departments) // 2])
        raise _SimulatedFailure


BACKFILL_YEARLY_RANKINGS_SQL = f"SELECT * FROM {sql.YEARLY_MART}"


def backfill_yearly_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a ranking for each yearly file and return the stored rankings."""
    rankings = YearlyRankings(inputs.create_store(spark))
    rankings.backfill(inputs.lines(spark, data_dir), inputs.indicators(spark, data_dir))
    return rankings.mart.read()


REFRESH_INCOMES_SQL = f"""
    SELECT refreshed.*, previous.surface_achetable_m2 AS previous_surface_m2
    FROM {sql.purchasing_power_sql(sql.PRICES, _REVISED_INCOMES)} AS refreshed
    JOIN {sql.PURCHASING_POWER_ROWS} AS previous USING ({sql.MARKET})
"""


def refresh_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute purchasing power from stored prices and the revised indicator file."""
    store = inputs.create_store(spark)
    _, indicators_dir = run_concurrently(
        spark,
        lambda: inputs.store_aggregates(
            store, inputs.load_purchasing_power(spark, data_dir)
        ),
        lambda: inputs.restore_indicator_file(spark, data_dir),
    )
    return purchasing.refresh_incomes(store, read_indicators(spark, indicators_dir))


MERGE_LATE_LINES_SQL = f"""
    WITH earlier AS {sql.CLEANED_SALES}, later AS {sql.clean_sales_sql(sql.LINES_WITH_FEED)}
    SELECT if(earlier.src_order IS NULL, 'inserted', 'kept') AS outcome,
           later.own_order AS src_order, later.annee, later.departement, later.code_commune,
           later.type_local, later.valeur_fonciere, later.surface_reelle_bati, later.prix_m2
    FROM later LEFT JOIN earlier ON {sql.null_safe_equal_sql("earlier", "later", sql.SALE_KEY)}
    UNION ALL
    SELECT 'deleted', src_order, annee, departement, code_commune, type_local, valeur_fonciere,
           surface_reelle_bati, prix_m2
    FROM earlier ANTI JOIN later ON {sql.null_safe_equal_sql("earlier", "later", sql.SALE_KEY)}
"""


def merge_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving feed lines into the stored clean sales and return each sale's outcome."""
    ledger = SalesLedger(inputs.create_store(spark))
    ledger.load(inputs.lines(spark, data_dir))
    return ledger.merge(read_table(spark, data_dir, "mutation_feed")).selectExpr(
        "outcome",
        "src_order",
        "annee",
        "departement",
        "code_commune",
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
        "prix_m2",
    )


UPSERT_COMMUNE_INCOMES_SQL = f"""
    SELECT code_commune_insee,
           if(is_incoming, incoming.nom_commune_insee, held.nom_commune_insee) AS nom_commune_insee,
           if(is_incoming, incoming.revenu_median, held.revenu_median) AS revenu_median,
           held.revenu_median AS previous_revenu,
           CASE WHEN is_held IS NULL THEN 'inserted' WHEN is_incoming IS NULL THEN 'retained'
                WHEN {sql.null_safe_equal_sql("held", "incoming", "nom_commune_insee, revenu_median")}
                THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM (SELECT *, true AS is_held FROM {sql.INCOMES}) AS held
    FULL JOIN (SELECT *, true AS is_incoming FROM {_REVISED_INCOMES}) AS incoming
        USING (code_commune_insee)
    WHERE code_commune_insee IS NOT NULL
"""


def upsert_commune_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the revised indicators into the income dimension and return each commune's outcome."""
    dimension = IncomeDimension(inputs.create_store(spark))
    _, indicators_dir = run_concurrently(
        spark,
        lambda: dimension.load(inputs.indicators(spark, data_dir)),
        lambda: inputs.restore_indicator_file(spark, data_dir),
    )
    return dimension.upsert(read_indicators(spark, indicators_dir))
