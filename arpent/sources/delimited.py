"""Read delimited text files, resolving columns by header name in each file.

Spark's CSV reader binds columns by position and uses one header for all files. Column order varies
between source files, so executors first read each file's header into a table of layouts. All files
are then read in a single scan, and each line is parsed using the layout of its own file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent import scratch
from arpent.sources.textfiles import TextFiles

# Null markers used by spreadsheets and export tools.
NULL_VALUES = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Padding between file offsets, since a compressed file can have more lines than bytes on disk.
_COMPRESSION_HEADROOM = 2**33


class DelimitedFiles:
    """Reader for the columns listed in ``columns``, which maps headers to output column names.

    ``layouts`` has one row per file. Its ``missing_columns`` is a comma-separated list of the
    headers missing from any part of the source file. If the first line is unreadable, all
    headers are reported as missing.
    """

    def __init__(
        self, files: TextFiles, separator: str, columns: Mapping[str, str]
    ) -> None:
        self._separator, self._names = separator, columns
        self.layouts = files.store_first_lines(self._describe)
        row_bytes = (
            F.octet_length("file_uri")
            + F.octet_length("file_name")
            + 8 * (len(columns) + 8)
        )
        n_bytes, unreadable_uris = self.layouts.agg(
            F.sum(row_bytes),
            F.collect_list(F.expr("if(header IS NULL, file_uri, NULL)")),
        ).first()
        can_broadcast = (n_bytes or 0) <= scratch.MAX_BROADCAST_BYTES
        self._lookup = F.broadcast(self.layouts) if can_broadcast else self.layouts
        self._data_lines = files.lines(without=unreadable_uris).filter("place > 0")

    def rows(self, **per_file_cols: Column) -> DataFrame:
        """Read the mapped columns as strings, skipping source files that lack any of them.

        Also adds ``file_name``, ``file_uri``, any ``per_file_cols`` derived from those two, and a
        ``src_order`` that increases monotonically within each file and across the sorted files.
        """
        nulls = ", ".join(f"'{marker}'" for marker in ("", *NULL_VALUES))
        # One expression per column would generate a method too long for the JVM to compile.
        values = f"transform(slots, n -> if(get(fields, n) IN ({nulls}), NULL, get(fields, n)))"
        metadata_cols = ["file_name", "file_uri", *per_file_cols, "src_order"]
        data_cols = [
            f"picked[{i}] AS {name}" for i, name in enumerate(self._names.values())
        ]
        return (
            self._lookup.filter("missing_columns = ''")
            .withColumns(per_file_cols)
            .join(self._data_lines.filter(~_is_blank(F.col("line"))), "file_uri")
            .withColumn("src_order", F.col("file_offset") + F.col("place"))
            # Use a generator so the optimizer does not repeat the split for every column.
            .select("*", F.explode(F.array(self._split(F.col("line")))).alias("fields"))
            .selectExpr(*metadata_cols, f"{values} AS picked")
            .selectExpr(*metadata_cols, *data_cols)
        )

    def line_shapes(self) -> DataFrame:
        """Profile the structure of each source file.

        Reports the column count, missing columns, and counts of data, blank, short and long lines.
        """
        line = F.col("line")
        n_fields = F.when(_is_blank(line), 0).otherwise(F.size(self._split(line)))
        layout_cols = ["file_name", "n_columns", "missing_columns"]
        return (
            self._lookup.join(self._data_lines, "file_uri")
            .select(*layout_cols, n_fields.alias("n_fields"))
            .unionByName(self.layouts.select(*layout_cols), allowMissingColumns=True)
            .groupBy("file_name", "missing_columns")
            .agg(
                F.expr("max(n_columns) AS n_columns"),
                F.expr("count_if(n_fields > 0) AS n_rows"),
                F.expr("count_if(n_fields = 0) AS n_blank"),
                F.expr("count_if(n_fields > 0 AND n_fields < n_columns) AS n_short"),
                F.expr("count_if(n_fields > n_columns) AS n_long"),
            )
        )

    def _describe(self, first_lines: DataFrame) -> DataFrame:
        required = F.lit(list(self._names))
        missing = F.array_except(required, F.coalesce("header", F.array()))
        all_missing = F.flatten(
            F.collect_set(missing).over(Window.partitionBy("file_name"))
        )
        indices = F.transform(
            required, lambda name: (F.array_position("header", name) - 1).cast("int")
        )
        # An unpartitioned window is safe: the file list is no larger than Spark's own file index.
        span = F.coalesce("size", F.lit(0)) + _COMPRESSION_HEADROOM
        offset = F.sum(span).over(Window.orderBy("file_name", "file_uri")) - span
        header = self._split(F.col("line"))
        return first_lines.withColumns(
            {"header": header, "file_offset": offset}
        ).select(
            "file_uri",
            "file_name",
            "header",
            F.coalesce(F.array_size("header"), F.lit(0))
            .cast("long")
            .alias("n_columns"),
            indices.alias("slots"),
            F.array_join(F.array_sort(F.array_distinct(all_missing)), ",").alias(
                "missing_columns"
            ),
            "file_offset",
        )

    def _split(self, line: Column) -> Column:
        """Split a line into fields. Quoted fields may contain separators and doubled quotes."""
        separator = f"\\{self._separator}"
        pattern = f'("(?:[^"]++|"")*+"|[^{separator}]*+){separator}'
        quoted = F.regexp_extract_all(
            F.concat(line, F.lit(self._separator)), F.lit(pattern), 1
        )
        unquoted = F.split(line, separator)
        return F.when(line.contains('"'), F.transform(quoted, _unquote)).otherwise(
            unquoted
        )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t")) == ""
