"""Utilities for starting streaming jobs and replaying archived input through them.

Each job in this package is returned as an unstarted :class:`StreamingJob`, so the caller can run
it continuously or trigger it periodically to process the available data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arpent.scratch import short_lived
from arpent.session import run_concurrently
from arpent.sources.amendments import MergeOnReadDataset

# Late data is never dropped, so there is no watermark. State is unbounded and must be kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, a file source ignores files more than a week older than the newest one. That could
# skip moved files, which keep their modification time.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}

REPLAY_CHUNKS = 3


class StreamingJob(NamedTuple):
    """An unstarted stream writer and the merge-on-read datasets it updates at row level."""

    writer: DataStreamWriter
    amended: Sequence[MergeOnReadDataset] = ()


def create_foreach_batch_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    upsert_targets: Sequence[MergeOnReadDataset] = (),
    output_mode: str = "append",
) -> StreamingJob:
    """Create a job that calls ``process_batch`` on each micro-batch.

    The job cleans up scratch data and compacts datasets as needed, so it can run indefinitely.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(stream_df.sparkSession):
            process_batch(batch_df, batch_id)
            for dataset in upsert_targets:
                dataset.settle_if_outgrown()

    return StreamingJob(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(run_batch),
        upsert_targets,
    )


def start(
    spark: SparkSession, job: StreamingJob, checkpoint: str, **trigger
) -> StreamingQuery:
    """Start a job, or resume it from ``checkpoint``. Existing session settings take precedence.

    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.
    """
    writer = job.writer.trigger(**trigger) if trigger else job.writer
    added_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        # Safe to unset: the query has its own copy of the session config.
        for key in added_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, job: StreamingJob, checkpoint: str, settle: bool = True
) -> None:
    """Process all data that has arrived since the last run, then stop.

    A store's datasets are up to date after every batch. With ``settle``, changes are also compacted
    into the base Parquet files before returning, at the cost of rewriting the affected partitions.
    """
    start(spark, job, checkpoint, availableNow=True).awaitTermination()
    if settle and job.amended:
        with short_lived(spark):
            run_concurrently(spark, *(dataset.settle for dataset in job.amended))


def replay(
    archive_df: DataFrame,
    arrival: Column,
    deliver: Callable[[DataFrame], None],
    job: Callable[[], StreamingJob],
    checkpoint: str,
    num_chunks: int = REPLAY_CHUNKS,
) -> None:
    """Replay archived input through a job in arrival order.

    The range of the numeric ``arrival`` column is split into equal-width chunks. After each chunk
    is delivered, the job resumes from its checkpoint and processes all available data. Its datasets
    are compacted after the last chunk.
    """
    first, last = archive_df.agg(F.min(arrival), F.max(arrival)).first()
    first, last = first or 0, last or 0
    bounds = [
        first + (last + 1 - first) * step // num_chunks
        for step in range(num_chunks + 1)
    ]
    for lower, upper in zip(bounds, bounds[1:]):
        deliver(archive_df.filter((arrival >= lower) & (arrival < upper)))
        run_available_now(
            archive_df.sparkSession, job(), checkpoint, settle=upper > last
        )
