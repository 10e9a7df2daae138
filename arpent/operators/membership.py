"""Semi-joins and anti-joins of a large table against the keys of a smaller one.

A plain join either broadcasts all keys, which take many times their on-disk size in memory, or
shuffles and sorts the whole large table. This module broadcasts only a Bloom filter of bounded
size. It eliminates most rows map-side, and an exact join checks the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent import scratch
from arpent.operators.joins import join_null_safe

# Maximum Bloom filter size, in 64-bit words. Beyond this, additional keys only send more false
# positives to the exact join.
MAX_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4

# Estimated size of one key column value in a broadcast hash table.
_BYTES_PER_VALUE = 32


class KeySet:
    """The ``key`` values of a materialized table. Duplicates are allowed; matching is null-safe.

    DataFrames checked against the set must have the same key columns and types.
    """

    def __init__(self, stored: DataFrame, key: Sequence[str]) -> None:
        self._key, self._keys = key, stored.select(*key)
        n_keys = self._keys.count()
        self._is_small = (
            n_keys * len(key) * _BYTES_PER_VALUE <= scratch.MAX_BROADCAST_BYTES
        )
        self._n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        candidates = rows if self._is_small else self._screen(rows)[0]
        return self._join(candidates, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against the set. Materialize them first, as they may be read twice."""
        if self._is_small:
            return self._join(rows, "left_anti")
        candidates, non_matches = self._screen(rows)
        return non_matches.union(self._join(candidates, "left_anti"))

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        keys = self._keys.hint("broadcast" if self._is_small else "merge")
        return join_null_safe(rows, keys, self._key, how)

    def _screen(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        hash_sql = f"xxhash64({', '.join(self._key)}) AS filter_hash"
        word_index = f"(filter_hash >>> {6 * _BITS_PER_KEY}) % {self._n_words}"
        bitmask = " | ".join(
            f"shiftleft(1L, int((filter_hash >>> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
        bloom_filter = (
            self._keys.selectExpr(hash_sql)
            .groupBy(F.expr(f"{word_index} AS filter_word"))
            .agg(F.expr(f"bit_or({bitmask}) AS filter_bits"))
        )
        probed = rows.selectExpr("*", hash_sql).join(
            F.broadcast(bloom_filter), F.expr(f"{word_index} = filter_word"), "left"
        )
        might_match = F.expr(f"(({bitmask}) & ~coalesce(filter_bits, 0)) = 0")
        return probed.filter(might_match).select(rows.columns), probed.filter(
            ~might_match
        ).select(rows.columns)
