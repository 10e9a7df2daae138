"""Document-level statistics for text quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.llm.batches import (
    segment_ids,
    iter_segment_id_blocks,
    splitmix64_finalise,
    split_words,
    translate,
)
from arpent.llm.frames import map_text_batches

# Bytes outside these classes, such as non-ASCII bytes, count as lowercase letters.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r\v\f",
    "line_end": "\n",
    "full_stop": ".",
    "clause_mark": ",;:'\"()-",
    "emphasis": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = bytes(
    next((i for i, chars in enumerate(_BYTE_CLASSES.values()) if chr(byte) in chars), 0)
    for byte in range(256)
)
_WORD_RATIOS = (
    "short_words",
    "long_words",
    "unlettered_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
)
STATISTICS = ("n_words", "word_length", "words_per_line", *_BYTE_CLASSES, *_WORD_RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column with the metrics in ``STATISTICS`` (zeros for empty text).

    Counts and lengths are log-transformed and ratios are square-rooted to stabilise their variance.
    """

    def compute_batch(texts: pa.Array) -> list:
        stats = compute_text_statistics(texts).astype(np.float32)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return [pa.ListArray.from_arrays(offsets, stats.ravel())]

    return map_text_batches(docs, compute_batch, "statistics array<float>")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per metric in ``STATISTICS``."""
    words = split_words(texts)
    n_texts = len(texts)
    n_classes = len(_BYTE_CLASSES)
    classes = translate(words.data, _CLASS_OF_BYTE)
    class_counts = sum(
        np.bincount(
            text_ids * n_classes + classes[block], minlength=n_texts * n_classes
        )
        for block, text_ids in iter_segment_id_blocks(words.offsets)
    ).reshape(n_texts, n_classes)
    n_newlines = class_counts[:, list(_BYTE_CLASSES).index("line_end")]
    # Exclude the newline separator that follows each text in the buffer.
    n_newlines -= 1

    text_ids = segment_ids(words.bounds)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    is_same_text = text_ids[:-2] == text_ids[2:]
    trigrams = (
        splitmix64_finalise(splitmix64_finalise(hashes[:-2]) + hashes[1:-1])
        + hashes[2:]
    )
    word_counts = [
        np.bincount(text_ids, lengths <= 3, n_texts),
        np.bincount(text_ids, lengths >= 15, n_texts),
        np.bincount(
            text_ids,
            classes[words.starts] > list(_BYTE_CLASSES).index("upper"),
            n_texts,
        ),
        *_count_repeats(hashes, text_ids, n_texts),
        _count_repeats(trigrams[is_same_text], text_ids[2:][is_same_text], n_texts)[0],
    ]
    mean_word_length = np.bincount(text_ids, lengths, n_texts) / np.maximum(n_words, 1)
    return np.column_stack(
        [
            *np.log1p([n_words, mean_word_length, n_words / (n_newlines + 1)]),
            np.sqrt(
                class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
            ),
            *np.sqrt(word_counts / np.maximum(n_words, 1)),
        ]
    )


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, both in total and for the most frequent hash."""
    id_bits = n_texts.bit_length()
    packed_keys = text_ids.view(np.uint64) << 64 - id_bits | hashes >> id_bits
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    key_text_ids = (unique_keys >> 64 - id_bits).view(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, key_text_ids, counts - 1)
    return np.bincount(key_text_ids, counts - 1, n_texts), max_repeats
