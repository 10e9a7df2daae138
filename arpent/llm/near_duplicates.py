"""Group near-duplicate documents by the SimHash of their word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arpent.llm.frames import map_text_batches
from arpent.llm.hamming_trie import link_close_keys
from arpent.operators.graph import connected_components, replace_by_root
from arpent.scratch import broadcast_if_small, materialize_lookup, materialize

# Match the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as the strict bitwise majority of its shingles' XXH64.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A shingle is ``shingle_words``
    words joined by spaces, or all words of a shorter text. Returns 0 if the text has no words.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see :func:`simhash`) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Texts that are null or have no words get
    fingerprint 0 and are linked like any other. Grouping depends only on text, so null or duplicate
    ids never merge groups. A group with only null ids has a null ``component_id``.
    """
    fingerprints = _compute_fingerprints(docs.select("doc_id", "text"), shingle_words)
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    vertices = _with_group(vertices, max_distance)
    component_ids = materialize_lookup(
        vertices.groupBy("group").agg(F.min("first").alias("component_id"))
    )
    components = materialize_lookup(
        vertices.join(component_ids, "group").select("fingerprint", "component_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to one unmodified row per group from :func:`near_duplicate_groups`.

    Keeps the row with the smallest ``doc_id``, nulls last, breaking ties by text hash. If several
    rows match on both, an arbitrary one is kept.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("version"),
    ).alias("rank")
    fingerprints = _compute_fingerprints(docs.select(sort_key, "text"), shingle_words)
    min_rank = F.min(F.struct("rank", "count")).alias("first")
    row_counts = fingerprints.groupBy("fingerprint", "rank").count()
    vertices = _with_group(
        materialize(row_counts.groupBy("fingerprint").agg(min_rank)), max_distance
    )
    canonical_keys = materialize(
        vertices.groupBy("group").agg(F.min("first").alias("k")).select("k.*")
    )

    def get_matching_rows(keys: DataFrame) -> DataFrame:
        keyed_docs = docs.select(sort_key, F.struct("*").alias("row"))
        return keyed_docs.join(broadcast_if_small(keys), "rank", "left_semi")

    # Only rows duplicated in the input need the extra dropDuplicates shuffle.
    deduplicated = get_matching_rows(canonical_keys.filter("count > 1")).dropDuplicates(
        ["rank"]
    )
    return (
        get_matching_rows(canonical_keys.filter("count = 1"))
        .unionByName(deduplicated)
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and materialize the result."""

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        fingerprints = map(partial(simhash, shingle_words=shingle_words), encoded_texts)
        return [np.fromiter(fingerprints, np.uint64).view(np.int64)]

    return materialize(
        map_text_batches(docs, fingerprint_batch, "fingerprint long").drop("text")
    )


def _with_group(vertices: DataFrame, max_distance: int) -> DataFrame:
    """Add the connected component id as ``group`` to materialized rows, one per fingerprint."""
    edges = link_close_keys(vertices.selectExpr("fingerprint AS key"), max_distance)
    roots = connected_components(edges)
    return replace_by_root(
        vertices.withColumn("group", F.col("fingerprint")), "group", roots
    )
