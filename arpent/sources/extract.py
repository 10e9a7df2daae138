"""Read and write CSV extracts that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite the extract ``name`` in ``folder``. Empty strings are quoted; nulls are not."""
    df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}", mode="overwrite")


def read_extract(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read an extract using the schema of its source table."""
    # The default nullValue is the empty string, which would also read quoted empty strings as null.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
    return reader.csv(f"{folder}/{name}", schema)
