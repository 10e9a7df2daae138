"""Queries that read, validate and profile the source text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.schemas import TRANSACTION_HEADERS
from arpent.sources.indicators import profile_indicators, read_indicators
from arpent.sources.transactions import read_transactions, validate_transactions

SCAN_TRANSACTIONS_SQL = f"SELECT * EXCLUDE (src_order) FROM {sql.DELIVERED_LINES}"


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the twelve required columns of every accepted transaction file as strings."""
    delivery = read_transactions(
        spark, inputs.restore_transaction_files(spark, data_dir)
    )
    return delivery.lines.selectExpr(
        "file_name", "annee", *TRANSACTION_HEADERS.values()
    )


SCAN_INDICATORS_SQL = f"SELECT * EXCLUDE (src_order) FROM {sql.REVISED_INDICATORS}"


def scan_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID, name, geographic level and income from each line of the indicator file."""
    return read_indicators(spark, inputs.restore_indicator_file(spark, data_dir)).drop(
        "src_order"
    )


VALIDATE_TRANSACTION_FILES_SQL = f"""
    SELECT file_name, len(header) AS n_columns,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           len(missing) = 0 AS accepted,
           count(*) FILTER (is_data) AS n_rows,
           count(*) FILTER (NOT is_data AND NOT is_header) AS n_blank,
           count(*) FILTER (is_data AND len(fields) < len(header)) AS n_short,
           count(*) FILTER (is_data AND len(fields) > len(header)) AS n_long
    FROM (SELECT *, [h FOR h IN list_sort({sql.string_list_sql(TRANSACTION_HEADERS)})
                     IF h NOT IN header] AS missing
          FROM {sql.TRANSACTION_FIELDS})
    GROUP BY file_name, header, missing
"""


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and counts of blank, short and long lines per transaction file."""
    return validate_transactions(
        spark, inputs.restore_transaction_files(spark, data_dir)
    )


INDICATOR_FILE_PROFILE_SQL = f"""
    WITH lines AS {sql.INDICATOR_FIELDS}
    SELECT generate_subscripts(fields, 1)::int AS column_no, unnest(fields) AS column_name,
           (SELECT count(*) FROM lines WHERE is_data) AS n_rows, len(fields) AS n_columns
    FROM lines WHERE is_header
"""


def indicator_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator file's column names, row count and column count."""
    return profile_indicators(spark, inputs.restore_indicator_file(spark, data_dir))
