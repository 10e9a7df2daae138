"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent import schemas

TABLE_SCHEMAS = {
    "mutation_lines": schemas.LINES,
    "reissued_lines": schemas.LINES,
    "mutation_feed": schemas.FEED,
    "mutation_file_lines": "file_name string, line_no bigint, raw_line string",
    "territory_indicators": schemas.INDICATORS,
    "indicator_file_lines": "line_no bigint, raw_line string",
    "income_editions": "src_order bigint, annee int, id string, revenu double",
    "commune_geography": (
        "code_commune string, code_epci string, code_departement string, code_region string"
    ),
    "commune_mergers": "code_avant string, code_apres string, date_effet date",
    "sale_reviews": "review_id bigint, src_order bigint, verdict string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
