"""Shared query helpers for input tables, derived datasets and scratch output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.operators.cleaning import clean_sales
from arpent.operators.incomes import commune_incomes, purchasing_power
from arpent.operators.prices import commune_prices
from arpent.operators.ranking import rank_markets
from arpent.plans.run import RunSettings
from arpent.scratch import materialize, create_scratch_folder
from arpent.session import run_concurrently
from arpent.sources.archive import restore_files
from arpent.sources.datasets import Store
from arpent.sources.tables import read_table
from arpent.sources.warehouse import Warehouse


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the yearly transaction files."""
    return read_table(spark, data_dir, "mutation_lines")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the territorial indicators table."""
    return read_table(spark, data_dir, "territory_indicators")


def load_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commune income dimension from the indicators."""
    return commune_incomes(indicators(spark, data_dir))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commune prices across all departments and years."""
    return commune_prices(clean_sales(lines(spark, data_dir)))


def load_purchasing_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join commune prices to incomes and compute the affordable floor area."""
    return purchasing_power(prices(spark, data_dir), load_incomes(spark, data_dir))


def mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market ranking across all departments and years."""
    return rank_markets(load_purchasing_power(spark, data_dir))


def restore_transaction_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived transaction text files to a scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, "transactions")
    restore_files(read_table(spark, data_dir, "mutation_file_lines"), output_dir)
    return output_dir


def restore_indicator_file(spark: SparkSession, data_dir: str) -> str:
    """Restore the revised indicator text file from the archive and return its directory."""
    output_dir = create_scratch_folder(spark, "indicators")
    archive = read_table(spark, data_dir, "indicator_file_lines")
    restore_files(
        materialize(archive.withColumn("file_name", F.lit("indicators.csv"))),
        output_dir,
    )
    return output_dir


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse backed by an empty catalog database."""
    return Warehouse(
        spark, f"arpent_{uuid.uuid4().hex}", create_scratch_folder(spark, "warehouse")
    )


def create_run_settings(spark: SparkSession, **overrides) -> RunSettings:
    """Create run settings that target an empty working directory, lake and warehouse."""
    warehouse = create_warehouse(spark)
    work_dir = create_scratch_folder(spark, "work")
    lake_dir = create_scratch_folder(spark, "lake")
    return RunSettings(
        work_dir, lake_dir, warehouse.database, warehouse.location, **overrides
    )


def store_aggregates(store: Store, purchasing_power_df: DataFrame) -> None:
    """Write purchasing power and commune prices, which are a subset of its columns."""
    purchasing_power_df = materialize(purchasing_power_df)
    run_concurrently(
        store.spark,
        lambda: store.prices.replace(purchasing_power_df),
        lambda: store.purchasing_power.replace(purchasing_power_df),
    )
