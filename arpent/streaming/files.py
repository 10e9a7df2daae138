"""Streaming ingestion of transaction files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.operators.lines import type_lines
from arpent.plans.merge import SalesLedger
from arpent.rules import SALE_NATURE
from arpent.schemas import TRANSACTION_HEADERS
from arpent.sources import filesystem
from arpent.sources.datasets import Store
from arpent.sources.partitioned import Dataset
from arpent.sources.transactions import read_transactions
from arpent.streaming.runner import (
    FILE_SOURCE_OPTIONS,
    StreamingJob,
    create_foreach_batch_job,
)

FILES_PER_BATCH = 1000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def raw_lines(store: Store) -> Dataset:
    """Return the dataset of ingested lines, partitioned by ``batch``.

    Line order is defined by ``file_name``, ``file_uri`` and ``src_order``, not by arrival time.
    """
    data_fields = ", ".join(f"{name} string" for name in TRANSACTION_HEADERS.values())
    lineage_fields = "file_name string, file_uri string, annee int, src_order bigint"
    schema = f"{lineage_fields}, {data_fields}, batch bigint"
    return store.dataset("raw_lines", schema, ["batch"])


def rejected_files(store: Store) -> Dataset:
    """Return the dataset of rejected files and their missing columns."""
    schema = "file_name string, missing_columns string, batch bigint"
    return store.dataset("refused_files", schema, ["batch"])


def ingest_arriving_files(
    spark: SparkSession,
    landing_dir: str,
    store: Store,
    ledger: SalesLedger | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingJob:
    """Append the lines of each new file in ``landing_dir`` to :func:`raw_lines`, exactly once.

    The stream carries only paths and tracks those already processed. The batch reader then parses
    each file using its own header. Retries are idempotent, as a batch overwrites its own partition.

    If ``ledger`` is given, the ingested lines are also merged into its clean sales and prices. The
    result matches a single batch load of all files, regardless of arrival order.
    """
    if ledger is not None:
        ledger.open()

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [filesystem.escape_glob(row.path) for row in batch_df.collect()]
        delivery = read_transactions(spark, paths)
        raw_lines(store).write(delivery.lines.withColumn("batch", F.lit(batch_id)))
        rejected_files(store).write(
            delivery.refused.withColumn("batch", F.lit(batch_id))
        )
        if ledger is not None:
            ingested_df = raw_lines(store).read([(str(batch_id),)])
            ledger.record(
                ingested_df, origin=F.concat_ws("\0", "file_name", "file_uri")
            )

    files_df = spark.readStream.options(**FILE_SOURCE_OPTIONS).load(
        landing_dir,
        format="binaryFile",
        schema=_LISTING_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    upsert_targets = [] if ledger is None else [ledger.sales, ledger.prices]
    return create_foreach_batch_job(
        files_df.select("path"), ingest_batch, upsert_targets
    )


def count_lines_per_file(lines_df: DataFrame) -> DataFrame:
    """Count ingested lines and sale lines per file and department."""
    is_sale_line = (F.col("nature_mutation") == SALE_NATURE) & (F.col("valeur") > 0)
    return (
        type_lines(lines_df)
        .groupBy("file_name", "departement")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_sale_line).alias("n_sale_lines"),
        )
    )
