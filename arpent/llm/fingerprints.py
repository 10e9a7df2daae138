"""SimHash fingerprints (Charikar, 2002) and permuted-table search (Manku et al., 2007).

Uses only built-in Spark functions, so everything runs in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
TERM_WORDS = 3
# Longer terms are rarer, so length serves as a weight that needs no corpus statistics. The cap
# prevents a single very long word from dominating the fingerprint.
MAX_TERM_WEIGHT = 32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, where ``fingerprint`` is a 64-bit SimHash of the text.

    Terms are three-word shingles, ignoring case and punctuation; a shorter text is a single term.
    Each term occurrence adds its weight to the vote for every bit set in its hash and subtracts it
    from the others. Ties resolve to 0, so a text that is null or has no words has fingerprint 0.
    Rows with the same ``doc_id`` (including null) and ``text`` are deduplicated.
    """
    words = tokenise_words("text").alias("words")
    tokenised = docs.select("doc_id", F.xxhash64("text").alias("version"), words)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - TERM_WORDS, F.lit(0)))
    term = F.concat_ws(
        " ", *(F.get("words", F.col("start") + k) for k in range(TERM_WORDS))
    )
    weight = F.least(F.octet_length("term"), F.lit(MAX_TERM_WEIGHT))
    terms = (
        tokenised.withColumn("start", F.explode(starts))
        .withColumn("term", term)
        .select(
            "doc_id",
            "version",
            F.xxhash64("term").alias("hash"),
            weight.alias("weight"),
        )
    )
    # A document's terms are adjacent, so partial aggregation sums its votes before the shuffle.
    votes = terms.groupBy("doc_id", "version").agg(
        *(
            F.expr(f"sum(((hash >> {b} & 1) * 2 - 1) * weight) AS v{b}")
            for b in range(BITS)
        )
    )
    fingerprint_sql = " | ".join(f"if(v{b} > 0, 1L << {b}, 0L)" for b in range(BITS))
    return votes.selectExpr("doc_id", f"{fingerprint_sql} AS fingerprint")


def find_within_radius(
    queries: DataFrame, indexed: DataFrame, radius: int = 3
) -> DataFrame:
    """Return each ``(query, fingerprint, distance)`` within Hamming distance ``radius`` once.

    Both inputs are reduced to distinct non-null ``fingerprint`` values, so duplicates do not grow
    the join. The bits are split into ``radius + 3`` blocks, at least three of which are identical
    in any match. Each combination of three blocks defines one permuted table and its join key.
    """
    tables = list(combinations(bit_blocks(radius + 3), 3))

    def explode_join_keys(df: DataFrame, col_name: str) -> DataFrame:
        fingerprints = (
            df.select(F.col("fingerprint").alias(col_name)).dropna().distinct()
        )
        join_keys = F.array(
            *(gather_bits(F.col(col_name), blocks) for blocks in tables)
        )
        return fingerprints.select(
            col_name, F.posexplode(join_keys).alias("table", "key")
        )

    diff_bits = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first_matching_table = F.coalesce(
        *(
            F.when(gather_bits(diff_bits, blocks) == 0, i)
            for i, blocks in enumerate(tables)
        )
    )
    return (
        explode_join_keys(queries, "query")
        .join(explode_join_keys(indexed, "fingerprint"), ["table", "key"])
        .withColumn("distance", hamming_distance("query", "fingerprint"))
        .filter(
            (F.col("distance") <= radius) & (F.col("table") == first_matching_table)
        )
        .select("query", "fingerprint", "distance")
    )


def count_within_radius(
    queries: DataFrame, indexed: DataFrame, radius: int = 3
) -> DataFrame:
    """Return the count and minimum id of indexed rows within ``radius`` of each matched query."""
    fingerprint_stats = indexed.groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    return (
        find_within_radius(queries, indexed, radius)
        .join(fingerprint_stats, "fingerprint")
        .groupBy("query")
        .agg(
            F.sum("n").alias("n_within_radius"),
            F.min("first").alias("first_within_radius"),
        )
    )


def tokenise_words(text_col: str) -> Column:
    """Split a text column into lowercase alphanumeric tokens. Null yields an empty array."""
    lowered = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left_col, right_col) / BITS


def as_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_col), BITS // 4, "0"))


def bit_blocks(n_blocks: int) -> list[range]:
    """Split a fingerprint's bit positions into ``n_blocks`` ranges of nearly equal size."""
    if not 2 <= n_blocks <= BITS:
        raise ValueError(f"{BITS} bits cannot be cut into {n_blocks} blocks")
    return [
        range(a, b)
        for a, b in pairwise(BITS * k // n_blocks for k in range(n_blocks + 1))
    ]


def gather_bits(value: Column, blocks: Sequence[range]) -> Column:
    """Extract the given bit blocks from ``value`` and pack them contiguously."""
    parts, offset = [], 0
    for block in blocks:
        bits = F.shiftright(value, block.start).bitwiseAND(2 ** len(block) - 1)
        parts.append(F.shiftleft(bits, offset))
        offset += len(block)
    return reduce(lambda acc, part: acc.bitwiseOR(part), parts)
