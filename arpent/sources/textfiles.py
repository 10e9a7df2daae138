"""Read text files with line positions, using Spark to list and scan any number of files.

A large file may be split into part files under a ``file_name=<name>`` directory. Each part repeats
the header line, and parts are ordered by path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.scratch import materialize, create_scratch_folder
from arpent.sources import filesystem

# Up to this file size, a full scan is cheaper than starting a Python worker to stop the scan early.
MAX_BYTES_READ_THROUGH = 16 * 2**20

_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_SKIP_DAMAGED = "spark.sql.files.ignoreCorruptFiles"
_LARGER_THAN_ANY_FILE = 2**40
# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_ROW_IN_TASK = f"monotonically_increasing_id() & {2**33 - 1}"


class TextFiles:
    """Reader for text files given as file paths, directories or glob patterns.

    ``wanted`` is an optional predicate on the file name. A missing path raises an error. Hidden
    files (starting with a dot or underscore) are skipped in directories but read if named directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        wanted: Callable[[Column], Column] = lambda _: F.lit(True),
    ) -> None:
        self.spark = spark
        self._wanted = wanted
        # Spark has no line numbers, so force one split per task and use the task's row index.
        # A scan retains the config of the session that created it, wherever it is used later.
        self._session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        self._session.conf.set("spark.sql.files.openCostInBytes", _LARGER_THAN_ANY_FILE)
        self._session.conf.unset("spark.sql.files.maxPartitionNum")
        self._session.conf.set(_SKIP_DAMAGED, False)
        patterns = [paths] if isinstance(paths, str) else paths
        readable_paths = [_stage_hidden_files(spark, pattern) for pattern in patterns]
        try:
            self._text = self._session.read.text(
                readable_paths, recursiveFileLookup=True
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(
                f"No input at {error.getMessageParameters()['path']}"
            ) from None

    def lines(self, without: Sequence[str] = ()) -> DataFrame:
        """Return each ``line`` with its ``file_uri`` and ``place``, skipping URIs in ``without``.

        ``place`` starts at 0, increases within a file, and stays below its uncompressed size.
        """
        return self._lines(~F.col("_metadata.file_path").isin(list(without)))

    def store_first_lines(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the first line of each file and materialize the result.

        The input columns are ``file_uri, file_name, size, line``. Both ``size`` and ``line`` are
        null for empty or unreadable files.
        """
        is_small_file = F.col("_metadata.file_size") <= MAX_BYTES_READ_THROUGH
        large_df = self._lines(~is_small_file)
        first_batches_df = large_df.mapInArrow(
            lambda batches: islice(batches, 1), large_df.schema
        )
        first_lines_df = (
            self._lines(is_small_file)
            .union(first_batches_df)
            .filter("place = 0")
            .unionByName(self._listing(), allowMissingColumns=True)
            .groupBy(
                "file_uri", _extract_file_name(F.col("file_uri")).alias("file_name")
            )
            .agg(F.max("size").alias("size"), F.max("line").alias("line"))
        )
        conf = self._session.conf
        original_split_size = conf.get(_SPLIT_SIZE)
        conf.set(_SPLIT_SIZE, _LARGER_THAN_ANY_FILE)
        conf.set(_SKIP_DAMAGED, True)
        try:
            return materialize(transform(first_lines_df), self.spark)
        finally:
            conf.set(_SPLIT_SIZE, original_split_size)
            conf.set(_SKIP_DAMAGED, False)

    def _lines(self, file_filter: Column) -> DataFrame:
        name_filter = self._wanted(_extract_file_name(F.col("_metadata.file_path")))
        return self._text.filter(file_filter & name_filter).selectExpr(
            "_metadata.file_path AS file_uri",
            "_metadata.file_size AS size",
            f"_metadata.file_block_start + ({_ROW_IN_TASK}) AS place",
            "value AS line",
        )

    def _listing(self) -> DataFrame:
        """List all matching files, including empty ones, without moving the list out of the JVM."""
        jvm = self._session._jvm
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._text._jdf.inputFiles()
        )
        java_dataset = self._session._jsparkSession.createDataset(
            uris, jvm.Encoders.STRING()
        )
        uri = F.regexp_replace("value", "^([^:/]+):///", "$1:/")
        files_df = DataFrame(java_dataset.toDF(), self._session).select(
            uri.alias("file_uri")
        )
        return files_df.filter(self._wanted(_extract_file_name(F.col("file_uri"))))


def _extract_file_name(uri: Column) -> Column:
    dir_name = F.substring_index(F.substring_index(uri, "/file_name=", -1), "/", 1)
    basename = _url_decode(F.substring_index(uri, "/", -1))
    return F.when(
        uri.contains("/file_name="), _url_decode(_url_decode(dir_name))
    ).otherwise(basename)


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _stage_hidden_files(spark: SparkSession, pattern: str) -> str:
    """Return a readable path, staging copies of hidden files because Spark readers skip them."""
    if not pattern.rsplit("/", 1)[-1].startswith(("_", ".")):
        return pattern
    hidden_paths = filesystem.glob_paths(spark, pattern)
    if not hidden_paths or not all(
        filesystem.is_file(spark, path) for path in hidden_paths
    ):
        return pattern
    staging_dir = create_scratch_folder(spark, "named-files")
    for index, path in enumerate(hidden_paths):
        name = quote(path.rsplit("/", 1)[-1])
        filesystem.copy_file(
            spark, path, f"{staging_dir}/file_name={name}/{index:09d}-{name}"
        )
    return filesystem.escape_glob(staging_dir)
