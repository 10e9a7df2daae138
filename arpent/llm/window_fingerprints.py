"""SimHash fingerprints of sliding word windows, using only built-in Spark functions.

A window's fingerprint is the bitwise majority of its word hashes. Short words are hashed together
with the next word; otherwise, windows full of stop words like "the" and "of" would all look alike.

The 64 one-byte vote counters are packed into eight longs (lanes), so each word takes eight
additions. Windows with the same start are computed incrementally, reusing the smaller one's counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sizes are odd to avoid tied votes, and small enough for a count to fit in seven bits.
WINDOW_SIZES = (1, 3, 5, 7, 9, 13, 17, 21, 25, 33, 41, 49, 57, 65)
SHORT_WORD_BYTES = 3
_LANES = range(8)
_WORDS_PER_STEP = 8
_LOW_BITS = f"{0x0101010101010101}L"


def window_fingerprints(
    df: DataFrame, sizes: Sequence[int], stride: int = 1
) -> DataFrame:
    """Explode ``words`` into one row per window, with ``start``, ``size`` and ``fingerprint``.

    ``sizes`` must be a subset of ``WINDOW_SIZES``. A window of each size starts every ``stride``
    words; incomplete windows are dropped.
    """
    sizes = sorted(sizes)
    keys = [name for name in df.columns if name != "words"]
    windows = df.select(*keys, F.transform("words", _word_hash).alias("hashes"))
    windows = windows.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(hashes) - {sizes[0]}, 0), {stride})) AS start",
        *(f"0L AS lane{lane}" for lane in _LANES),
    )
    keep_cols = [*keys, "hashes", "start"]
    step_ends = range(_WORDS_PER_STEP + 1, sizes[-1], _WORDS_PER_STEP)
    for prev_size, size in pairwise(sorted({0, *step_ends, *sizes})):
        windows = _accumulate_bit_votes(windows, range(prev_size, size), keep_cols)
        if size in sizes:
            windows = windows.withColumn(
                f"print{size}", F.expr(_majority_bits_sql(size))
            )
            keep_cols.append(f"print{size}")

    simhashes = F.posexplode(F.array(*(f"print{size}" for size in sizes))).alias(
        "n", "fingerprint"
    )
    return (
        windows.select(
            *keys, "start", F.expr("size(hashes) - start AS room"), simhashes
        )
        .withColumn("size", F.lit(sizes)[F.col("n")])
        .filter("size <= room")
        .select(*keys, "start", "size", "fingerprint")
    )


def _word_hash(word: Column, place: Column) -> Column:
    is_short = F.octet_length(word) <= SHORT_WORD_BYTES
    return F.xxhash64(word, F.when(is_short, F.get("words", place + 1)))


def _accumulate_bit_votes(
    df: DataFrame, offsets: range, keep_cols: Sequence[str]
) -> DataFrame:
    """Add the bit votes of the words at ``offsets`` from ``start`` to the lane counters."""
    hash_exprs = (f"coalesce(get(hashes, start + {i}), 0L) AS word{i}" for i in offsets)
    lane_exprs = []
    for lane in _LANES:
        votes = " + ".join(
            f"(shiftright(word{i}, {lane}) & {_LOW_BITS})" for i in offsets
        )
        lane_exprs.append(f"lane{lane} + {votes} AS lane{lane}")
    # The inline() generator makes codegen start a new method. With plain projections, all steps
    # would be fused into one method too large for the JVM to compile.
    return df.selectExpr("*", *hash_exprs).selectExpr(
        *keep_cols, f"inline(array(struct({', '.join(lane_exprs)})))"
    )


def _majority_bits_sql(size: int) -> str:
    """Build SQL that biases each counter so a majority reaches 64, then packs bit 6 of each."""
    bias = f"{64 - (size + 1) // 2} * {_LOW_BITS}"
    return " | ".join(
        f"((lane{lane} + {bias} >> 6 & {_LOW_BITS}) << {lane})" for lane in _LANES
    )
