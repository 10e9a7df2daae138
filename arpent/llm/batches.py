"""Vectorised text processing for the Arrow batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2**18
_BYTES_PER_ROW = 64


class WordSpans(NamedTuple):
    """The words of a batch of texts, stored as byte ranges in a shared buffer.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks and runs."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        first_chunk = np.cumsum(n_chunks) - n_chunks
        word_ids = np.repeat(np.arange(len(lengths)), n_chunks)
        chunk_offsets = (np.arange(len(word_ids)) - first_chunk[word_ids]) << 3
        remaining = (lengths[word_ids] - chunk_offsets).view(np.uint64)
        chunks = sliding_uint64_view(self.data)[self.starts[word_ids] + chunk_offsets]
        chunks <<= 64 - (np.minimum(remaining, 8) << 3)
        return np.add.reduceat(
            splitmix64_finalise(splitmix64_finalise(chunks) + remaining), first_chunk
        )


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, about ``SLICE_BYTES`` each. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end].fill_null("")


def concatenate(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a newline-delimited byte buffer and the texts' start offsets plus a final offset."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([b"", *raw, b" " * 8]), np.uint8)
    return data, np.cumsum([1, *(len(text) + 1 for text in raw)])


def split_words(texts: pa.Array) -> WordSpans:
    """Split the texts on ASCII whitespace."""
    data, offsets = concatenate(texts)
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return WordSpans(
        data, offsets, edges[::2], edges[1::2], np.searchsorted(edges[::2], offsets)
    )


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment id ``i`` of each element in the ranges ``bounds[i]:bounds[i + 1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def iter_segment_id_blocks(bounds: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's slice and segment ids, to bound memory use on very large texts."""
    for start in range(bounds[0], bounds[-1] + 1, SLICE_BYTES):
        end = min(start + SLICE_BYTES, bounds[-1])
        yield slice(start, end), segment_ids(bounds.clip(start, end))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation that diffuses every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def count_hashes(arrays: Iterable[np.ndarray]) -> dict[str, np.ndarray]:
    """Count each distinct value across the arrays, returning the columns ``hash`` and ``n``."""
    values, counts = zip(*(np.unique(array, return_counts=True) for array in arrays))
    distinct, inverse_indices = np.unique(np.concatenate(values), return_inverse=True)
    totals = np.bincount(inverse_indices, np.concatenate(counts))
    return {"hash": distinct.view(np.int64), "n": totals.astype(np.int64)}
