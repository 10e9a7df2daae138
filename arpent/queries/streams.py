"""Queries that replay archived input in batches, restarting the streaming job for each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators.lines import type_lines, with_commune_code, with_sale_date
from arpent.operators.prices import MARKET_KEY
from arpent.plans.mart import MART_TABLE
from arpent.plans.merge import SalesLedger
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.scratch import materialize, create_scratch_folder
from arpent.sources.archive import restore_files
from arpent.sources.datasets import Store
from arpent.sources.tables import read_table
from arpent.streaming import feed, files
from arpent.streaming.runner import StreamingJob, replay

_FEED = "(SELECT DISTINCT * FROM mutation_feed)"

STREAM_INGEST_FILES_SQL = f"""
    SELECT file_name, departement, count(*) AS n_lines,
           count(*) FILTER (nature_mutation = 'Vente' AND valeur > 0) AS n_sale_lines
    FROM {sql.typed_lines_sql(sql.DELIVERED_LINES)} GROUP BY ALL
"""


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive and count the stored lines per file."""
    store = inputs.create_store(spark)
    _replay_files(spark, data_dir, store)
    return files.count_lines_per_file(files.raw_lines(store).read())


STREAM_FILES_TO_PRICES_SQL = (
    f"SELECT * FROM {sql.prices(sql.clean_sales_sql(sql.DELIVERED_LINES))}"
)


def stream_files_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction files as they arrive and return the final commune prices."""
    store = inputs.create_store(spark)
    _replay_files(spark, data_dir, store, SalesLedger(store))
    return store.prices.read()


STREAM_LAND_FEED_SQL = f"""
    SELECT src_order, annee, published_at, nature_mutation, type_local, departement, code_commune,
           valeur, surface, sale_date
    FROM {sql.typed_lines_sql(_FEED)}
"""


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a deduplicated table and return the parsed lines."""
    table_path = create_scratch_folder(spark, "feed")
    _replay_feed(spark, data_dir, lambda lines: feed.land_feed(lines, table_path))
    ingested_lines = spark.read.schema(schemas.FEED).parquet(table_path)
    return with_sale_date(with_commune_code(type_lines(ingested_lines))).selectExpr(
        "src_order",
        "annee",
        "published_at",
        "nature_mutation",
        "type_local",
        "departement",
        "code_commune",
        "valeur",
        "surface",
        "sale_date",
    )


STREAM_CLEAN_SALES_SQL = f"SELECT {', '.join(schemas.parse_schema(schemas.CLEAN_SALES))} FROM {sql.clean_sales_sql(_FEED)}"


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clean sales after replaying the full feed."""
    store = inputs.create_store(spark)
    _replay_feed(spark, data_dir, lambda lines: feed.maintain_clean_sales(lines, store))
    return store.clean_sales.read()


STREAM_RANKING_MART_SQL = f"SELECT * FROM {sql.mart(sql.purchasing_power_sql(sql.prices(sql.clean_sales_sql(sql.LINES_WITH_FEED)), sql.INCOMES))}"


def stream_ranking_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the yearly files, then update it by replaying the full feed."""
    ledger = SalesLedger(inputs.create_store(spark))
    warehouse = inputs.create_warehouse(spark)
    incomes = materialize(inputs.load_incomes(spark, data_dir))
    ledger.load(inputs.lines(spark, data_dir))
    feed.store_ranking(ledger, incomes, warehouse)
    _replay_feed(
        spark,
        data_dir,
        lambda lines: feed.maintain_ranking(lines, ledger, incomes, warehouse),
    )
    return warehouse.table(MART_TABLE)


STREAM_WEEKLY_SALES_SQL = f"""
    SELECT departement, date_trunc('week', sale_date)::date AS week_start, count(*) AS n_sales,
           sum(valeur) AS total_value, count(*) FILTER (delay_days > 90) AS n_late
    FROM (SELECT {sql.SALE_KEY}, sale_date, min({sql.DELAY_DAYS}) AS delay_days
          FROM {sql.sale_lines_sql(_FEED)} WHERE sale_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
"""


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's sale count, total value and late publications by department and week."""
    store = inputs.create_store(spark)
    _replay_feed(
        spark, data_dir, lambda lines: feed.maintain_weekly_sales(lines, store)
    )
    return feed.weekly_sales(store).read().drop("week_year")


STREAM_PRICE_ALERTS_SQL = f"""
    SELECT src_order, {sql.MARKET}, prix_m2, prix_m2_median,
           if(prix_m2 < prix_m2_median, 'low', 'high') AS side
    FROM {sql.clean_sales_sql(_FEED)} JOIN {sql.PRICES} USING ({sql.MARKET})
    WHERE nb_ventes >= 20 AND prix_m2 NOT BETWEEN prix_m2_median / 2 AND prix_m2_median * 2
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's clean sales priced under half or over twice their commune's median."""
    store = inputs.create_store(spark)
    prices = inputs.prices(spark, data_dir)
    _replay_feed(
        spark, data_dir, lambda lines: feed.maintain_price_alerts(lines, prices, store)
    )
    alerts = feed.price_alerts(store).read()
    return alerts.selectExpr(
        "src_order", *MARKET_KEY, "prix_m2", "prix_m2_median", "side"
    )


def _replay_files(
    spark: SparkSession, data_dir: str, store: Store, ledger: SalesLedger | None = None
) -> None:
    landing_dir = create_scratch_folder(spark, "landing")
    replay(
        read_table(spark, data_dir, "mutation_file_lines"),
        # The archive has no arrival timestamps, so replay whole files in arbitrary order.
        arrival=F.hash("file_name"),
        deliver=lambda lines: restore_files(lines, landing_dir),
        job=lambda: files.ingest_arriving_files(spark, landing_dir, store, ledger),
        checkpoint=create_scratch_folder(spark, "checkpoint"),
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], StreamingJob]
) -> None:
    landing_dir = create_scratch_folder(spark, "landing")
    replay(
        read_table(spark, data_dir, "mutation_feed"),
        arrival=F.unix_micros("published_at"),
        deliver=lambda lines: lines.write.mode("append").parquet(landing_dir),
        job=lambda: job(feed.read_feed(spark, landing_dir)),
        checkpoint=create_scratch_folder(spark, "checkpoint"),
    )
