"""Streaming jobs that consume the feed of individually published transaction lines.

Delivery is at-least-once and out of order, and lines of the same sale can arrive weeks apart.
Every job stores the same result regardless of ordering, duplicates or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators import cleaning
from arpent.operators.incomes import purchasing_power
from arpent.operators.lines import published_sale_lines
from arpent.operators.prices import MARKET_KEY
from arpent.operators.ranking import rank_markets, filter_by_min_sales
from arpent.plans.mart import MART_TABLE
from arpent.plans.merge import SalesLedger
from arpent.rules import DEFAULT_RULES, MIN_SALES, CleaningRules
from arpent.scratch import materialize_lookup, materialize
from arpent.sources.amendments import MergeOnReadDataset
from arpent.sources.datasets import Store
from arpent.sources.partitioned import Dataset
from arpent.sources.warehouse import Warehouse
from arpent.streaming.runner import (
    FILE_SOURCE_OPTIONS,
    StreamingJob,
    create_foreach_batch_job,
)

LATE_AFTER_DAYS = 90
ALERT_FACTOR = 2.0


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream lines from the Parquet files that land in ``feed_dir``."""
    return (
        spark.readStream.options(**FILE_SOURCE_OPTIONS)
        .schema(schemas.FEED)
        .parquet(feed_dir)
    )


def land_feed(feed_df: DataFrame, output_path: str) -> StreamingJob:
    """Deduplicate the feed on ``src_order`` and append it to ``output_path`` as Parquet."""
    deduplicated_df = feed_df.dropDuplicates(["src_order"])
    return StreamingJob(
        deduplicated_df.writeStream.format("parquet").option("path", output_path)
    )


def maintain_clean_sales(
    feed_df: DataFrame, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> StreamingJob:
    """Upsert clean sales into the store, deleting any sale that a later line invalidates."""
    return _maintain_derived_dataset(
        feed_df, store.clean_sales, rules, lambda sales_df: sales_df
    )


def price_alerts(store: Store) -> MergeOnReadDataset:
    """Return the dataset of clean sales priced far from their commune's median, with ``side``."""
    schema = f"{schemas.CLEAN_SALES}, prix_m2_median double, side string"
    base = store.dataset(
        "price_alerts", schema, ["annee"], ["code_commune", "src_order"]
    )
    return MergeOnReadDataset.over(base, cleaning.CLEAN_SALE_KEY)


def maintain_price_alerts(
    feed_df: DataFrame,
    prices_df: DataFrame,
    store: Store,
    factor: float = ALERT_FACTOR,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingJob:
    """Update :func:`price_alerts` with sales over ``factor`` times above or below a fixed median."""
    medians_df = materialize_lookup(
        filter_by_min_sales(prices_df).select(*MARKET_KEY, "prix_m2_median")
    )
    price = F.col("prix_m2")
    median = F.col("prix_m2_median")
    side = F.when(price < median / factor, "low").when(price > median * factor, "high")

    def find_outliers(df: DataFrame) -> DataFrame:
        return (
            df.join(medians_df, list(MARKET_KEY))
            .withColumn("side", side)
            .filter("side IS NOT NULL")
        )

    return _maintain_derived_dataset(feed_df, price_alerts(store), rules, find_outliers)


def store_ranking(
    ledger: SalesLedger,
    incomes_df: DataFrame,
    warehouse: Warehouse,
    min_sales: int = MIN_SALES,
) -> None:
    """Fully rebuild the mart from the ledger's prices, as one new price can change every rank."""
    purchasing_power_df = purchasing_power(ledger.prices.read(), incomes_df)
    warehouse.replace_table(MART_TABLE, rank_markets(purchasing_power_df, min_sales))


def maintain_ranking(
    feed_df: DataFrame,
    ledger: SalesLedger,
    incomes_df: DataFrame,
    warehouse: Warehouse,
    min_sales: int = MIN_SALES,
) -> StreamingJob:
    """Merge each micro-batch into a ledger loaded from the yearly files and rebuild the ranking."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.record(batch_df)
        store_ranking(ledger, incomes_df, warehouse, min_sales)

    return create_foreach_batch_job(
        feed_df, process_batch, [ledger.sales, ledger.prices]
    )


def weekly_sales(store: Store) -> Dataset:
    """Return the dataset of sale count, value and late count per department and week of sale."""
    schema = """
        departement string, week_start date, n_sales bigint, total_value double, n_late bigint,
        week_year int
    """
    return store.dataset("weekly_sales", schema, ["week_year"])


def maintain_weekly_sales(
    feed_df: DataFrame, store: Store, late_after_days: int = LATE_AFTER_DAYS
) -> StreamingJob:
    """Update :func:`weekly_sales`. A sale is late if none of its lines was published on time.

    An on-time line may arrive after a late one. To avoid retractions, each sale emits the ``seen``
    and ``timely`` events at most once, and the late count is the difference between their counts.
    """
    events_expr = (
        f"if(delay_days > {late_after_days:d}, array('seen'), array('seen', 'timely'))"
    )
    weekly_totals_df = (
        published_sale_lines(feed_df)
        .selectExpr(
            *cleaning.SALE_KEY,
            "date_sub(sale_date, weekday(sale_date)) AS week_start",
            f"explode({events_expr}) AS event",
        )
        .dropDuplicates()
        .groupBy("departement", "week_start")
        .agg(
            F.expr("count_if(event = 'seen') AS n_sales"),
            F.expr("sum(if(event = 'seen', valeur, 0)) AS total_value"),
            F.expr("count_if(event = 'seen') - count_if(event = 'timely') AS n_late"),
        )
        .selectExpr("*", "year(week_start) AS week_year")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        weekly_sales(store).write(batch_df.repartition("week_year"))

    return create_foreach_batch_job(
        weekly_totals_df, process_batch, output_mode="complete"
    )


def _maintain_derived_dataset(
    feed_df: DataFrame,
    dataset: MergeOnReadDataset,
    rules: CleaningRules,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingJob:
    """Incrementally update ``dataset`` by applying ``transform`` to the feed's clean sales.

    The streaming state holds one fixed-size summary per sale. Each micro-batch emits the changed
    summaries, whose rows are then upserted, or deleted if the sale is no longer valid.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validated_df = materialize(
            cleaning.validate_sales(batch_df, rules), dataset.spark
        )
        dataset.amend(
            transform(cleaning.select_valid_sales(validated_df)),
            cleaning.get_invalidated_sale_keys(validated_df),
        )

    summaries_df = cleaning.summarise_sales(
        cleaning.filter_relevant_lines(feed_df, rules), rules
    )
    return create_foreach_batch_job(
        summaries_df, process_batch, [dataset], output_mode="update"
    )
