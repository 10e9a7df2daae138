"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A result that is read several times is written there once. Unlike a cached DataFrame, it survives
executor loss, and its size on disk shows whether it is small enough to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 10 * 2**20

# (application id, checkpoint folder) -> the application's own scratch subfolder.
_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
# Table returned by :func:`materialize` -> (scratch folder, path of its files).
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    It is deleted when the enclosing :func:`short_lived` block, or else the application, exits.
    """
    return _get_current_folder(spark).new_child(label)


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating their lineage.

    The result is bound to ``session`` if given, and otherwise to the session of ``rows``.
    """
    spark = session or rows.sparkSession
    folder = _get_current_folder(spark)
    path = folder.new_child("table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_tables[table] = folder, path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. They must not be read again."""
    for table in tables:
        folder, path = _materialized_tables.pop(table)
        folder.remove_child(path)


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then drop the materialized ``table`` that they replace."""
    new_table = materialize(rows)
    drop_materialized(table)
    return new_table


def stored_bytes(stored: DataFrame) -> int:
    """Return a materialized table's size on disk, or the estimated size of a projection of it."""
    return stored._jdf.queryExecution().analyzed().stats().sizeInBytes()


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table is small on disk. Larger tables are shuffled."""
    return (
        F.broadcast(stored) if stored_bytes(stored) <= MAX_BROADCAST_BYTES else stored
    )


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize per-key results before they are joined back to their source rows.

    This makes their size known. If they are too large to broadcast, they now get a separate
    shuffle for the join, which Spark needs in order to split a skewed partition.
    """
    return broadcast_if_small(materialize(rows))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in a stream."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="arpent-"))
    return context.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_checkpoint_folder(spark)
    cache_key = spark.sparkContext.applicationId, parent
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent)
    return _application_folders[cache_key]
