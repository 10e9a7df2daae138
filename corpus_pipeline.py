"""Five-stage pipeline that turns raw documents into a training mix.

Each stage reads the materialized output of the previous one. Scanning the input several times
therefore recomputes nothing upstream, and losing an executor only reruns that executor's tasks.

Every stage processes texts in full regardless of length and returns empty output for empty input.
Extra columns of any name pass through unchanged, except ``epoch``, which the last stage sets.

Stages that use Python workers cap the session's Arrow batch size at ``TEXT_BATCH_SETTINGS``. The
cap stays in place because their results are evaluated lazily; only :func:`run` reverts it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    pseudonyms,
    settings,
)
from arpent.llm.tables import read_table
from arpent.scratch import create_scratch_folder, short_lived
from arpent.session import create_session, cap_size_settings, sizes_at_most

# Each Arrow batch has several off-heap copies, in the JVM and in Python workers that outlive the
# stage and retain the memory. At Spark's default of 64 MB, that adds up to hundreds of MB per core.
TEXT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the ``lang`` labels and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from fitting but still scored. Duplicate rows are either all kept or all dropped.
    """
    cap_size_settings(spark, TEXT_BATCH_SETTINGS)
    return language.filter_by_language_score(docs, language.fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near-duplicate texts, including fully duplicate rows.

    The row with the lowest ``doc_id`` (nulls last) is kept, with a hash of the text as tie-breaker.
    Null and empty texts are treated as duplicates of each other.
    """
    cap_size_settings(spark, TEXT_BATCH_SETTINGS)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Each row is checked on its own text, even if its ID is null or duplicated. Null and empty texts
    are kept.
    """
    leaks_df = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks_df)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with pseudonyms.

    All rows are kept, including duplicates. Text length is preserved, and null texts remain null.
    """
    cap_size_settings(spark, TEXT_BATCH_SETTINGS)
    nested_df = docs.select("text", F.struct("*").alias("row"))
    pseudonymised_df = pseudonyms.pseudonymise(
        nested_df, settings.get_pseudonym_key(spark)
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    return pseudonymised_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a weighted source mix the size of the corpus, with one row per document and ``epoch``.

    Null is treated as its own source. Duplicate rows are sampled equally often, and null or empty
    texts are excluded. ``n_chars`` is recomputed because a source's last text may be truncated.
    """
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs, settings.SOURCE_WEIGHTS))
    return mix.documents().withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with short_lived(spark), sizes_at_most(spark, TEXT_BATCH_SETTINGS):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder to write the mix to, as Parquet")
    args = parser.parse_args()
    run(create_session(), args.data).write.parquet(args.output)
