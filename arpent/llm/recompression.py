"""Recompression (Jeż, 2015): locally consistent parsing of token sequences.

Each round first replaces every run of identical symbols with a new symbol. It then splits the
alphabet in two and merges every "left" symbol followed by a "right" one into a pair symbol. Symbol
IDs and sides are derived from hashes, so all tasks agree on them without a shared dictionary.

Near the boundaries of a repeat, the parse depends on the surrounding text. Each symbol therefore
tracks its *reach*, the range of context words it depends on. A symbol is *interior* to a window if
its reach lies inside the window: every copy of the window then has that symbol at the same offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from arpent.llm.batches import splitmix64_finalise

_RUN_SALT, _PAIR_SALT = 0x52554E, 0x50414952
_INDEX_BITS = 32


class Symbols(NamedTuple):
    """A parsed sequence: symbol ``i`` has ID ``name[i]`` and covers words ``start[i]:end[i]``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    def select(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column.take(indices) for column in self))


def iter_recompression_steps(
    word_hashes: np.ndarray, n_rounds: int
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield the parsed sequence and the indices of its new symbols after each step."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield symbols, start
    for round_index in range(n_rounds):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols, new_indices
        symbols, new_indices = _compress_pairs(symbols, round_index)
        yield symbols, new_indices


def window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence ID for each sliding window.

    The anchor is the window's longest interior symbol, hashed together with its reach. Identical
    windows have the same anchor hash, but never the same occurrence ID. Every window has an anchor,
    even if it is a single word. Length is capped at a sixth of the window when ranking symbols,
    because an anchor with a short reach is shared by many consecutive windows.
    """
    n_windows = len(word_hashes) - window_size + 1
    if n_windows <= 0:
        return word_hashes[:0], np.zeros(0, np.int64)
    length_cap = min(max(window_size // 6, 2), 255)

    candidates = []
    coverage = np.zeros(len(word_hashes) + 1, np.int32)
    for symbols, new_indices in iter_recompression_steps(
        word_hashes, n_rounds=2 * length_cap.bit_length()
    ):
        symbols = symbols.select(new_indices)
        is_candidate = symbols.reach_end - symbols.reach_start <= window_size
        is_candidate &= coverage.take(symbols.start) == coverage.take(symbols.end)
        symbols = symbols.select(np.flatnonzero(is_candidate))
        candidates.append(symbols)
        if len(capped_ends := symbols.end[symbols.end - symbols.start >= length_cap]):
            coverage += np.bincount(capped_ends, minlength=len(coverage)).cumsum(
                dtype=np.int32
            )
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))

    prefix_sums = np.cumulative_sum(word_hashes, include_initial=True)
    start_sums, end_sums = prefix_sums.take(
        [symbols.reach_start, symbols.reach_end], mode="clip"
    )
    anchor_hashes = splitmix64_finalise(
        splitmix64_finalise(symbols.name) + end_sums - start_sums
    )

    # Rank by length, then hash, then creation order. None depends on words outside the window.
    length = np.minimum(symbols.end - symbols.start, length_cap).astype(np.uint64)
    priority = (length << 24 | anchor_hashes >> 40) << _INDEX_BITS
    priority |= np.arange(len(priority), dtype=np.uint64)
    max_priority = _max_over_covering_ranges(
        symbols.reach_end, symbols.reach_start + window_size + 1, priority
    )
    occurrence_ids = (
        max_priority[window_size : window_size + n_windows] & 2**_INDEX_BITS - 1
    ).view(np.int64)
    return anchor_hashes.take(occurrence_ids), occurrence_ids


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    first = np.flatnonzero(np.append(True, symbols.name[1:] != symbols.name[:-1]))
    last = np.append(first[1:], len(symbols.name)) - 1
    ids = symbols.name.take(first)
    start = symbols.start.take(first)
    end = symbols.end.take(last)
    new_indices = np.flatnonzero(last > first)
    ids[new_indices] = splitmix64_finalise(
        splitmix64_finalise(ids[new_indices] ^ _RUN_SALT)
        + (last - first)[new_indices].view(np.uint64)
    )

    # A run ends where the neighbouring symbol differs. One adjacent word is usually enough to
    # determine that; otherwise, extend the run's reach to include the neighbour's reach.
    reach_start = np.minimum(symbols.reach_start.take(first), start - 1)
    reach_end = np.maximum(symbols.reach_end.take(last), end + 1)
    first_words = word_hashes.take(start)
    last_words = word_hashes.take(end - 1)
    ambiguous = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    reach_start[ambiguous] = np.minimum(
        reach_start[ambiguous], symbols.reach_start[first[ambiguous] - 1]
    )
    reach_end[ambiguous] = np.maximum(
        reach_end[ambiguous], symbols.reach_end[first[ambiguous] - 1]
    )
    ambiguous = np.flatnonzero(first_words[:-1] == first_words[1:])
    reach_start[ambiguous] = np.minimum(
        reach_start[ambiguous], symbols.reach_start[last[ambiguous] + 1]
    )
    reach_end[ambiguous] = np.maximum(
        reach_end[ambiguous], symbols.reach_end[last[ambiguous] + 1]
    )
    return Symbols(ids, start, end, reach_start, reach_end), new_indices


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name >> round_index & 1).astype(bool)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    retained_indices = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    # Merged or not, a left symbol depends on the next symbol and a right symbol on the previous one.
    neighbours = (retained_indices + 2 * is_left.take(retained_indices) - 1).clip(
        0, len(is_left) - 1
    )
    ids, start, end, reach_start, reach_end = symbols.select(retained_indices)
    new_indices = np.flatnonzero(is_pair_start.take(retained_indices))
    ids[new_indices] = splitmix64_finalise(
        splitmix64_finalise(ids[new_indices] ^ _PAIR_SALT)
        + symbols.name.take(neighbours[new_indices])
    )
    end[new_indices] = symbols.end.take(neighbours[new_indices])
    reach_start = np.minimum(reach_start, symbols.reach_start.take(neighbours))
    reach_end = np.maximum(reach_end, symbols.reach_end.take(neighbours))
    return Symbols(ids, start, end, reach_start, reach_end), new_indices


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that cover it.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and
    each block's maximum is propagated down to its halves.
    """
    levels = np.frexp(ends - starts)[1] - 1
    table = np.zeros((levels.max() + 1, ends.max()), np.uint64)
    row_offsets = levels * np.int64(table.shape[1])
    np.maximum.at(table.ravel(), row_offsets + starts, values)
    np.maximum.at(table.ravel(), row_offsets + ends - (1 << levels), values)
    for level in range(levels.max(), 0, -1):
        parents = table[level]
        children = table[level - 1]
        half = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return table[0]
