"""Reader for the pipe-delimited property transaction files."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.schemas import TRANSACTION_HEADERS
from arpent.sources.delimited import DelimitedFiles
from arpent.sources.textfiles import TextFiles

logger = logging.getLogger(__name__)

SEPARATOR = "|"

# Maximum number of rejected files to log. ``Delivery.refused`` has the full list.
_MAX_LOGGED_REJECTIONS = 20


class Delivery(NamedTuple):
    """Lines from the accepted files, plus the rejected files and their missing columns."""

    lines: DataFrame
    refused: DataFrame


def read_transactions(
    spark: SparkSession,
    paths: str | Sequence[str],
    years: Collection[int] | None = None,
    stated_year: int | None = None,
) -> Delivery:
    """Read the twelve required columns as strings, plus source file, ``src_order`` and ``annee``.

    The year is the first four-digit sequence in the file name; files outside ``years`` are not
    opened. If set, ``stated_year`` applies to all files regardless of name. Files with a missing
    column or unreadable header are rejected and reported. A missing path or year raises an error.
    """
    if years is None or stated_year is not None:
        files = _open_transaction_files(TextFiles(spark, paths))
    else:
        files = _open_transaction_files(
            TextFiles(spark, paths, lambda name: _extract_year(name).isin(list(years)))
        )
        found_years = files.layouts.agg(
            F.collect_set(_extract_year(F.col("file_name")))
        ).first()[0]
        if missing_years := set(years) - set(found_years):
            raise FileNotFoundError(f"No file of {sorted(missing_years)} at {paths}")

    rejected_df = files.layouts.select("file_name", "missing_columns").filter(
        "missing_columns <> ''"
    )
    for name, missing_columns in sorted(set(rejected_df.take(_MAX_LOGGED_REJECTIONS))):
        logger.warning("Refused %s: it lacks %s", name, missing_columns)
    year = (
        _extract_year(F.col("file_name")) if stated_year is None else F.lit(stated_year)
    )
    return Delivery(files.rows(annee=year), rejected_df.distinct())


def validate_transactions(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return one row per file with its header validation result and malformed line counts."""
    file_stats_df = _open_transaction_files(TextFiles(spark, paths)).line_shapes()
    return file_stats_df.selectExpr(
        "file_name",
        "n_columns",
        "missing_columns",
        "missing_columns = '' AS accepted",
        "n_rows",
        "n_blank",
        "n_short",
        "n_long",
    )


def _open_transaction_files(files: TextFiles) -> DelimitedFiles:
    return DelimitedFiles(files, SEPARATOR, TRANSACTION_HEADERS)


def _extract_year(file_name: Column) -> Column:
    return F.regexp_extract(file_name, "[0-9]{4}", 0).try_cast("int")
