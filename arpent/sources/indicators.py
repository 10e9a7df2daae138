"""Reader for the semicolon-delimited territorial indicators file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arpent.functions.parsing import parse_number
from arpent.schemas import INCOME_HEADER, INDICATOR_HEADERS
from arpent.sources.delimited import DelimitedFiles
from arpent.sources.textfiles import TextFiles

SEPARATOR = ";"


def read_indicators(
    spark: SparkSession, path: str, income_header: str = INCOME_HEADER
) -> DataFrame:
    """Read ``id``, ``nom`` and ``niveau`` as strings and ``revenu`` as a number.

    ``src_order`` records the source row order. A missing file or column raises an error, since
    ranking requires income data.
    """
    column_mapping = {
        income_header if header == INCOME_HEADER else header: name
        for header, name in INDICATOR_HEADERS.items()
    }
    files = DelimitedFiles(TextFiles(spark, path), SEPARATOR, column_mapping)
    layout = _get_first_layout(files.layouts.orderBy(F.desc("missing_columns")), path)
    if layout.missing_columns:
        raise ValueError(
            f"{layout.file_name} at {path} lacks the columns {layout.missing_columns}"
        )
    df = files.rows().drop("file_name", "file_uri")
    return df.withColumn("revenu", parse_number(F.col("revenu")))


def profile_indicators(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per column in the file, along with the file's row and column counts."""
    files = DelimitedFiles(TextFiles(spark, path), SEPARATOR, INDICATOR_HEADERS)
    header = _get_first_layout(files.layouts.orderBy("file_offset"), path).header or [
        ""
    ]
    return (
        files.line_shapes()
        .select("*", F.posexplode(F.lit(header)).alias("place", "column_name"))
        .selectExpr("place + 1 AS column_no", "column_name", "n_rows", "n_columns")
    )


def _get_first_layout(layouts_df: DataFrame, path: str) -> Row:
    if (layout := layouts_df.first()) is None:
        raise FileNotFoundError(f"No indicator file at {path}")
    return layout
