"""Restore source files from an archive table with one row per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.ordering import with_range_blocks, with_preceding_row_count
from arpent.scratch import materialize_lookup

MIN_LINES_PER_PART = 50_000


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Write archived ``(file_name, line_no, raw_line)`` rows back as text files in ``folder``.

    To parallelize the write, large files are split into consecutive parts that each start with
    the header, in the layout that :mod:`arpent.sources.textfiles` reads as a single file. By
    default, the part size is the archive's line count divided by the number of shuffle
    partitions, with a minimum of ``MIN_LINES_PER_PART``.
    """
    counts = archive.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    total, max_lines = (
        n or 0 for n in counts.agg(F.sum("n_lines"), F.max("n_lines")).first()
    )
    if lines_per_part is None:
        n_partitions = int(
            archive.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        lines_per_part = max(MIN_LINES_PER_PART, total // n_partitions)
    if max_lines <= lines_per_part:
        lines = archive.selectExpr("*", "array(0) AS parts")
    else:
        lines = _assign_parts(
            archive.join(materialize_lookup(counts), "file_name"), lines_per_part
        )

    # Emit file_name and part from a generator. If either were a constant, the optimizer would drop
    # it from the sort, and the writer would re-sort by partition columns only, losing line order.
    part_expr = "inline(transform(parts, n -> struct(file_name, lpad(string(n), 9, '0') AS part)))"
    (
        lines.selectExpr("line_no", "raw_line", part_expr)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )


def _assign_parts(lines: DataFrame, size: int) -> DataFrame:
    """Add a ``parts`` array of output part numbers: one for a data line, all for a header."""
    is_large = F.col("n_lines") > size
    large_files = with_range_blocks(lines.filter(is_large), ["file_name", "line_no"])
    numbered = with_preceding_row_count(
        large_files, ["file_name"], ["block"], ["line_no"]
    )
    all_parts = f"sequence(0, (n_lines - 1) div {size:d})"
    part = f"array(rows_before div {size:d})"
    assigned = numbered.selectExpr(
        *lines.columns, f"if(rows_before = 0, {all_parts}, {part}) AS parts"
    )
    return assigned.union(lines.filter(~is_large).selectExpr("*", "array(0)"))
