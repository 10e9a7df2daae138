"""Queries that run the text operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.llm import (
    decontamination,
    fingerprints,
    language,
    masked_lm,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    repeats,
    settings,
)
from arpent.llm.tables import read_table
from arpent.llm.text_statistics import with_statistics
from arpent.scratch import materialize

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII replaced."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonyms.pseudonymise(docs, settings.get_pseudonym_key(spark)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_pseudonyms",
        "array_join(array_sort(array_distinct(pseudonyms.kind)), ',') AS kinds",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", fingerprints.as_hex("fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a hash of the remaining text."""
    deduplicated_df = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    filters = language.fit_language_filters(docs.filter("NOT held_out"))
    predictions_df = language.identify_languages(docs, filters)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third from training."""
    docs = with_statistics(read_table(spark, data_dir, "documents"))
    stats_df = materialize(
        docs.select("doc_id", (_assign_fold(3) == 1).alias("held_out"), "statistics")
    )
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    model = quality.fit_quality_model(
        stats_df.filter("NOT held_out").join(labels_df, "doc_id")
    )
    return quality.score_quality(stats_df, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return masked_lm.score_documents(docs, masked_lm.fit_masked_model(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its best-matching benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, settings.SOURCE_WEIGHTS)
    ).allocation()


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n_folds
