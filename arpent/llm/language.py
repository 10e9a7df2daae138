"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
store one bit per language in every slot, so ANDing an n-gram's slots tests membership in all
languages at once. A text is assigned the language with the most hits, after correcting for each
filter's expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.llm.batches import (
    concatenate,
    count_hashes,
    sliding_uint64_view,
    iter_segment_id_blocks,
    splitmix64_finalise,
    slices,
    translate,
)
from arpent.llm.frames import map_text_batches
from arpent.scratch import materialize

UNDETERMINED = "und"
GRAM_BYTES = (3, 5)
SLOT_BITS, PROBES = 20, 3
# The filters use 1 MiB per eight languages and are sent to every executor.
MAX_LANGUAGES = 512

# An n-gram is typical of a language if it meets this minimum relative frequency, which bounds the
# filter's fill ratio, and is not much more frequent in another language.
MIN_GRAM_RATE = 5e-6
MIN_RATE_OF_BEST = 0.25

_SLOT_MASK = 2**SLOT_BITS - 1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``i % 8`` of ``slots[i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that are typical of each language."""
        hits = np.zeros((len(texts), len(self.slots), 8))
        ngram_counts = np.zeros((len(texts), 1))
        for hashes, text_ids in _hash_ngrams(texts):
            probes = [
                (hashes >> SLOT_BITS * k & _SLOT_MASK).view(np.int64)
                for k in range(PROBES)
            ]
            for plane_index, plane in enumerate(self.slots):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in probes])
                mask_counts = np.bincount(
                    text_ids << 8 | masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
            ngram_counts[:, 0] += mask_counts.reshape(-1, 256).sum(axis=1)
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            ngram_counts, 1
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def fit_language_filters(
    labelled: DataFrame, texts_per_language: int = 10_000
) -> LanguageFilters:
    """Build the Bloom filters from ``text`` and ``lang``, ignoring rows with a null ``lang``.

    Languages with more than ``texts_per_language`` rows are downsampled to about that many by text
    hash. Languages are ordered by descending row count, then by name.
    """
    labelled = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    row_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    slots = np.zeros((-(-len(row_counts) // 8), 2**SLOT_BITS), np.uint8)
    if row_counts:
        language_id = (
            F.array_position(F.lit(list(row_counts)), F.col("lang")) - 1
        ).cast("int")
        bucket = F.pmod(
            F.xxhash64("text"), F.lit(list(row_counts.values()))[language_id]
        )
        sample = labelled.filter(bucket < texts_per_language).withColumn(
            "language", language_id
        )
        filled = _build_bloom_slots(_select_typical_ngrams(sample)).toArrow()
        slots[filled["plane"].to_numpy(), filled["slot"].to_numpy()] = filled[
            "mask"
        ].to_numpy()
    fill_ratios = np.array(
        [np.mean(slots[i // 8] >> i % 8 & 1) for i in range(len(row_counts))]
    )
    return LanguageFilters(tuple(row_counts), slots, fill_ratios**PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams typical of that language.

    Only ``text`` is read and every row is returned. Texts that are null or contain no letters are
    labelled ``und`` with score 0, as are all texts if the filters contain no languages. Ties are
    broken in favour of the language with more labelled rows.
    """

    def predict(texts: pa.Array) -> list:
        language_ids = np.full(len(texts), len(filters.languages))
        best_scores = np.zeros(len(texts))
        if filters.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            scores = filters.shares(texts)[has_letters].clip(0, 1)
            language_ids[has_letters], best_scores[has_letters] = scores.argmax(
                axis=1
            ), scores.max(axis=1)
        return [
            pa.array([*filters.languages, UNDETERMINED]).take(language_ids),
            best_scores,
        ]

    return map_text_batches(docs, predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Return the unmodified rows that score at least ``min_score`` for a known language.

    Texts that are null, empty or contain no letters are always dropped. If the filters contain no
    languages, all other rows are kept.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), filters
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices, in blocks, for each n-gram length.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = concatenate(pc.utf8_lower(texts))
    data = translate(data, _LETTERS_ONLY)
    keep_mask = np.append((data[:-1] != 32) | (data[1:] != 32), True)
    # Each text includes its leading space and is terminated by the next text's leading space.
    bounds = np.cumsum(
        [0, *(np.count_nonzero(keep_mask[a:b]) for a, b in pairwise(offsets - 1))]
    )
    windows = sliding_uint64_view(np.append(data[keep_mask], np.zeros(8, np.uint8)))
    for block, text_ids in iter_segment_id_blocks(bounds):
        remaining_bytes = (
            bounds[1:].take(text_ids) + 1 - np.arange(block.start, block.stop)
        )
        for length in GRAM_BYTES:
            in_bounds = remaining_bytes >= length
            yield splitmix64_finalise(
                (windows[block] << 64 - 8 * length)[in_bounds] + length
            ), text_ids[in_bounds]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language_id in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            counts = count_hashes(
                hashes for chunk in slices(texts) for hashes, _ in _hash_ngrams(chunk)
            )
            yield pa.record_batch(
                {"language": pa.repeat(language_id, len(counts["n"])), **counts}
            )


def _select_typical_ngrams(sample: DataFrame) -> DataFrame:
    partial_counts = sample.mapInArrow(_count_ngrams, "language int, hash long, n long")
    counts = materialize(
        partial_counts.groupBy("language", "hash").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("rate", F.col("n") / F.col("total"))
        .filter(F.col("rate") >= MIN_GRAM_RATE)
        .withColumn("best_rate", F.max("rate").over(Window.partitionBy("hash")))
        .filter(F.col("rate") >= MIN_RATE_OF_BEST * F.col("best_rate"))
    )


def _build_bloom_slots(ngrams: DataFrame) -> DataFrame:
    probes = [
        F.shiftright("hash", SLOT_BITS * k).bitwiseAND(_SLOT_MASK)
        for k in range(PROBES)
    ]
    return (
        ngrams.select("language", F.explode(F.array(*probes)).alias("slot"))
        .groupBy(F.expr("language div 8").alias("plane"), "slot")
        .agg(F.expr("bit_or(shiftleft(1, language % 8)) AS mask"))
    )
