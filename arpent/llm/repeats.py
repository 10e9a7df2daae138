"""Corpus-wide exact passage deduplication that keeps the first occurrence.

Recompression assigns an anchor symbol to each sliding window of words. A *span* (the ``stretch``
column) is a run of windows with the same anchor. Three passes progressively narrow the candidates:

1. A span with a unique anchor contains no duplicates. This rules out most of the corpus.
2. The remaining spans are compared in full. Among identical spans, all but the first are duplicates.
3. Distinct spans that share an anchor may still partially overlap, and are compared per window.

Comparisons use a 128-bit cryptographic digest of the actual words. Each pass is an aggregation that
returns only the first occurrence of a key, so even a passage with a billion copies is reduced
map-side, and its key is never used in a join. Document text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.llm.batches import segment_ids, slices, split_words
from arpent.llm.recompression import window_anchors

# A span is packed into one long: its word offset in the high bits, its window count in the low bits.
_COUNT_BITS = 32
_LOCATION_SCHEMA = "doc_id long, stretch long"
_DIGEST_SCHEMA = "high long, low long"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeats(docs: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position, and are matched against the
    original input, before any removal. Words are split on ASCII whitespace and must match exactly.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` word index ranges, end exclusive. Words are removed with their trailing
    whitespace. Null text becomes an empty string. Duplicate rows count as one document and get the
    same result. A text is left intact and excluded from matching if its ``doc_id`` is null or is
    shared with a text that sorts before it.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    is_first_for_id = (
        F.rank().over(Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text")))
        == 1
    )
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts_df = docs.filter("doc_id IS NOT NULL").withColumn("ordered", is_first_for_id)

    def run_step(
        step: Callable[[_Windows], dict], schema: str, **spans_by_column: DataFrame
    ) -> DataFrame:
        df = texts_df
        for column, spans_df in spans_by_column.items():
            doc_spans_df = (
                spans_df.repartition("doc_id")
                .groupBy("doc_id")
                .agg(F.collect_list("stretch"))
            )
            df = df.join(doc_spans_df.toDF("doc_id", column), "doc_id", "left")
        return df.mapInArrow(
            lambda batches: _map_window_batches(step, window_size, batches), schema
        )

    unique_df = _find_first_occurrences(
        run_step(_extract_anchors, f"anchor long, {_LOCATION_SCHEMA}"), "anchor"
    ).filter("n = 1")
    shared_df = run_step(
        _hash_shared_spans,
        f"anchor long, {_DIGEST_SCHEMA}, {_LOCATION_SCHEMA}",
        settled=unique_df,
    )
    first_spans_df = _find_first_occurrences(shared_df, "anchor", "high", "low")
    single_variant_df = _find_first_occurrences(first_spans_df, "anchor").filter(
        "n = 1"
    )
    windows_df = run_step(
        _hash_single_windows,
        f"{_DIGEST_SCHEMA}, {_LOCATION_SCHEMA}",
        originals=first_spans_df,
        settled=single_variant_df,
    )
    first_windows_df = _find_first_occurrences(windows_df, "high", "low")
    deduplicated_df = run_step(
        _remove_repeated_spans,
        _RESULT_SCHEMA,
        unique=unique_df,
        unrivalled=single_variant_df,
        firsts=first_windows_df,
    )
    # Rows with a null doc_id bypass the shuffle to avoid skew: they would all hash to one partition.
    return deduplicated_df.unionByName(_with_no_removals(docs.filter("doc_id IS NULL")))


def _with_no_removals(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumns(
        {"text": text, "n_words": n_words, "n_removed": F.lit(0), "removed": F.array()}
    )


def _find_first_occurrences(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the location of each key's first occurrence and its total occurrence count."""
    # Later occurrences of a key within a document have a null span, so min_by never ties on doc_id.
    candidate_doc_id = F.when(F.col("stretch").isNotNull(), F.col("doc_id"))
    return df.groupBy(*key_cols).agg(
        F.min(candidate_doc_id).alias("doc_id"),
        F.min_by("stretch", candidate_doc_id).alias("stretch"),
        F.count("*").alias("n"),
    )


class _Windows:
    """Sliding word windows over a batch of texts, each identified by the index of its first word."""

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array, size: int) -> None:
        self.rows, self.size = rows, size
        self.words = split_words(texts)
        self.owner = segment_ids(self.words.bounds)
        is_eligible = rows["ordered"].to_numpy(zero_copy_only=False)
        last_start = np.where(is_eligible, self.words.bounds[1:] - size, -1)
        self.exists = np.arange(len(self.owner)) <= last_start.take(self.owner)

    def listed(self, column: str) -> np.ndarray:
        """Return a mask of the windows covered by each row's spans in ``column``."""
        span_lists = self.rows[column]
        spans = span_lists.flatten().to_numpy()
        doc_offsets = np.repeat(
            self.words.bounds[:-1], span_lists.value_lengths().fill_null(0)
        )
        return self._in_ranges(
            doc_offsets + (spans >> _COUNT_BITS), spans % 2**_COUNT_BITS
        )

    def words_in(self, window_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any selected window."""
        return self._in_ranges(np.flatnonzero(window_mask), self.size)

    def stretches(
        self, window_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the selected windows into spans and return their starts, window counts and anchors."""
        positions = np.flatnonzero(self.words_in(window_mask))
        anchor_hashes, occurrence_ids = window_anchors(
            self.words.hashes().take(positions), self.size
        )
        selected_indices = np.flatnonzero(window_mask.take(positions))
        positions = positions.take(selected_indices)
        occurrence_ids = occurrence_ids.take(selected_indices)
        span_starts = np.flatnonzero(
            np.diff(occurrence_ids, prepend=-1) | np.diff(positions, prepend=-1) - 1
        )
        anchors = anchor_hashes[selected_indices[span_starts]].view(np.int64)
        return (
            positions[span_starts],
            np.diff(span_starts, append=len(positions)),
            anchors,
        )

    def digests(self, starts: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Hash each span's words, joined by single spaces, into two 64-bit digest halves."""
        words = self.words
        sizes = words.ends - words.starts + 1
        offsets = np.cumulative_sum(sizes, include_initial=True)
        normalised = words.data.take(
            np.repeat(words.starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        )
        normalised[offsets[1:] - 1] = ord(" ")
        text = normalised.tobytes()
        byte_ranges = zip(
            offsets[starts].tolist(), offsets[starts + counts + self.size - 1].tolist()
        )
        digest_bytes = b"".join(
            [blake2b(text[a:b], digest_size=16).digest() for a, b in byte_ranges]
        )
        return dict(
            zip(("high", "low"), np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T)
        )

    def keyed(
        self, starts: np.ndarray, counts: np.ndarray, keys: dict[str, np.ndarray]
    ) -> dict:
        """Return the key and location columns for the given spans.

        ``stretch`` is null for all but the first occurrence of a key within a text.
        """
        row_indices = self.owner.take(starts)
        composite_keys = np.stack([*keys.values(), row_indices])
        order = np.lexsort(composite_keys)
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[order[1:]] = ~np.diff(composite_keys.take(order, axis=1)).any(
            axis=0
        )
        packed_spans = pa.array(
            starts - self.words.bounds[row_indices] << _COUNT_BITS | counts,
            mask=is_duplicate,
        )
        return {
            **keys,
            "doc_id": self.rows["doc_id"].take(row_indices),
            "stretch": packed_spans,
        }

    def _in_ranges(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        n_edges = len(self.owner) + 1
        deltas = np.bincount(starts, None, n_edges) - np.bincount(
            starts + lengths, None, n_edges
        )
        return deltas[:-1].cumsum() > 0


def _map_window_batches(
    step: Callable[[_Windows], dict],
    window_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in slices(batch["text"]):
            yield pa.record_batch(
                step(_Windows(batch.slice(offset, len(texts)), texts, window_size))
            )
            offset += len(texts)


def _extract_anchors(windows: _Windows) -> dict:
    starts, counts, anchors = windows.stretches(windows.exists)
    return windows.keyed(starts, counts, {"anchor": anchors})


def _hash_shared_spans(windows: _Windows) -> dict:
    starts, counts, anchors = windows.stretches(
        windows.exists & ~windows.listed("settled")
    )
    return windows.keyed(
        starts, counts, {"anchor": anchors, **windows.digests(starts, counts)}
    )


def _hash_single_windows(windows: _Windows) -> dict:
    starts = np.flatnonzero(windows.listed("originals") & ~windows.listed("settled"))
    counts = np.ones_like(starts)
    return windows.keyed(starts, counts, windows.digests(starts, counts))


def _remove_repeated_spans(windows: _Windows) -> dict:
    words = windows.words
    is_first_occurrence = (
        windows.listed("unique")
        | windows.listed("unrivalled")
        | windows.listed("firsts")
    )
    is_removed = windows.words_in(windows.exists & ~is_first_occurrence)
    is_continuation = np.append(
        False, is_removed[1:] & is_removed[:-1] & (np.diff(windows.owner) == 0)
    )
    starts = np.flatnonzero(is_removed & ~is_continuation[: len(is_removed)])
    ends = (
        np.flatnonzero(is_removed & ~np.roll(is_continuation, -1)[: len(is_removed)])
        + 1
    )
    range_bounds = np.searchsorted(starts, words.bounds)

    data = words.data.tobytes()
    text_ends = words.offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_ends[windows.owner[starts]]
    )
    byte_starts, byte_ends, texts = (
        words.starts[starts].tolist(),
        byte_ends.tolist(),
        [],
    )
    for begin, end, (a, b) in zip(words.offsets, text_ends, pairwise(range_bounds)):
        texts.append(
            b"".join(
                data[x:y]
                for x, y in zip([begin, *byte_ends[a:b]], [*byte_starts[a:b], end])
            )
        )

    doc_offsets = words.bounds[windows.owner[starts]]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return {
        "doc_id": windows.rows["doc_id"],
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(windows.owner[is_removed], minlength=len(texts)),
        "removed": pa.ListArray.from_arrays(
            range_bounds.astype(np.int32), removed_ranges
        ),
    }
