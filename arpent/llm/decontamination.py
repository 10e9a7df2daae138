"""Finding benchmark items inside documents, from Spark's own functions alone.

1. Documents and items are cut into windows that are sized after the items, and each window gets a
   SimHash. An item's windows start at every word, so those of a document may skip some.
2. Multi-index hashing (Norouzi et al., 2012) finds every pair of windows within the Hamming radius:
   one of its ``radius // 2 + 1`` blocks of bits must be equal but for at most one bit.
3. Each such pair names a document and an item. The item's shingles are then compared exactly with
   those of every passage of the document.

An item's windows fit in the run of words that any passing passage must share with it, however it
was edited. Such a passage thus has a window at distance 0 and is always found. If that run is too
short for a telling window, the item is looked up by its heaviest shingles, which is just as sure.

The corpus has several windows per word, far too many to shuffle. They are looked up where they are
made, in a broadcast index. A benchmark whose index is too large for that is searched in shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.llm.fingerprints import (
    BITS,
    bit_blocks,
    gather_bits,
    hamming_distance,
    tokenise_words,
)
from arpent.llm.window_fingerprints import WINDOW_SIZES, window_fingerprints
from arpent.scratch import broadcast_if_small, materialize_lookup, materialize

SHINGLE_WORDS = 5
STRIDE = 3
# Entries have a fixed size, so this limit corresponds to a hash table of about 100 MB.
MAX_BROADCAST_ENTRIES = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, radius: int = 7
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id, item_id, start, similarity``.

    ``similarity`` is the weighted fraction of the item's five-word shingles found in the best
    passage of the item's length, and ``start`` is that passage's word offset. A shingle's weight is
    its count in the item times its inverse document frequency across items (TF-IDF), so shared
    wording counts little. Case and punctuation are ignored. ``version`` is a hash of the document.

    Texts and items that are null or shorter than a shingle match nothing. Duplicate rows in either
    table count once, ids may be null, and ties are broken by the earliest passage.
    """
    items = benchmark.select(
        "item_id", tokenise_words("text").alias("words")
    ).distinct()
    items = materialize(
        items.filter(F.size("words") >= SHINGLE_WORDS).withColumn(
            "item", F.xxhash64(*items.columns)
        )
    )
    docs = docs.select(_doc_version_hash().alias("version"), "doc_id", "text")
    weights = materialize(_compute_shingle_weights(items))
    candidates = _find_candidate_pairs(docs, items, weights, min_similarity, radius)
    best_match = F.min(F.struct(-F.col("similarity"), "start", "similarity")).alias(
        "best"
    )
    return (
        _compute_similarities(docs, candidates, broadcast_if_small(weights))
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("version", "doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.start", "best.similarity", "version")
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best ``item_id, similarity`` per input row.

    ``leaks`` comes from :func:`find_leaks`. A clean document has a null item and similarity 0.
    """
    best_match = F.min(F.struct(-F.col("similarity"), "item_id", "similarity")).alias(
        "likest"
    )
    leak_summary = materialize_lookup(
        leaks.groupBy("version").agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        docs.select("doc_id", _doc_version_hash().alias("version"))
        .join(leak_summary, "version", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "likest.item_id AS item_id",
            "coalesce(likest.similarity, 0) AS similarity",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, leaving other rows unchanged."""
    contaminated_versions = materialize_lookup(leaks.select("version").distinct())
    rows = docs.select(_doc_version_hash().alias("version"), F.struct("*").alias("row"))
    return rows.join(contaminated_versions, "version", "left_anti").select("row.*")


def _doc_version_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    weights: DataFrame,
    min_similarity: float,
    radius: int,
) -> DataFrame:
    """Materialize a superset of the ``(version, item)`` pairs that reach ``min_similarity``."""
    # Taking the highest weights first gives the minimum shingle count that meets the threshold.
    min_shingles = F.count_if(F.col("heavier") / F.col("total") < min_similarity)
    items = items.join(
        weights.groupBy("item").agg(min_shingles.alias("least_shingles")), "item"
    )
    # Use the largest window that fits in the shared run, along with the next word, at any stride
    # alignment. Windows shorter than a shingle would match nearly every document.
    valid_sizes = F.filter(
        F.lit([size for size in WINDOW_SIZES if size >= SHINGLE_WORDS]),
        lambda size: size + STRIDE <= F.col("run"),
    )
    items = items.withColumn(
        "run", _min_shared_run_length(F.greatest("least_shingles", F.lit(1)))
    )
    items = materialize(
        items.select("item", F.array_max(valid_sizes).alias("own_size"), "words")
    )
    item_window_sizes = [
        size for size, in items.select("own_size").distinct().collect()
    ]
    sizes = [size for size in item_window_sizes if size is not None]

    candidate_dfs = _search_windows(docs, items, sizes, radius) if sizes else []
    if None in item_window_sizes or not sizes:
        fallback_weights = weights.join(
            items.filter("own_size IS NULL"), "item", "semi"
        )
        candidate_dfs.append(_search_shingles(docs, fallback_weights, min_similarity))
    return reduce(DataFrame.union, candidate_dfs)


def _n_shingles() -> Column:
    return F.size("words") - SHINGLE_WORDS + 1


def _min_shared_run_length(min_shingles: Column) -> Column:
    """Return how many consecutive ``words`` a passage must share to match ``min_shingles``.

    Two shared runs are separated by four non-matching shingles, minus one per word of overlap, and
    they can overlap only on phrases that the item repeats. This bounds the number of runs in the
    passage, and the longest run is at least as long as their mean.
    """

    def has_unique_ngrams(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - n + 1)
        ngrams = F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice("words", start, n))
        )
        return F.size(F.array_distinct(ngrams)) == F.size(starts)

    min_gap = sum(has_unique_ngrams(n).cast("int") for n in range(1, SHINGLE_WORDS))
    max_runs = F.floor(F.try_divide(_n_shingles() - min_shingles, min_gap)) + 1
    return (
        F.coalesce(F.ceil(F.try_divide(min_shingles, max_runs)), F.lit(1))
        + SHINGLE_WORDS
        - 1
    )


def _search_windows(
    docs: DataFrame, items: DataFrame, sizes: list[int], radius: int
) -> list[DataFrame]:
    """Materialize the ``(version, item)`` pairs with windows within ``radius``, per index shard."""
    blocks = bit_blocks(max(radius // 2 + 1, 2))
    item_windows = window_fingerprints(items, sizes).filter("size = own_size")
    index = materialize(_build_window_index(item_windows, blocks))
    n_shards = index.count() // MAX_BROADCAST_ENTRIES + 1
    shard = F.pmod(F.xxhash64(*index.columns), F.lit(n_shards))

    words = docs.select("version", tokenise_words("text").alias("words"))
    windows = window_fingerprints(words, sizes, STRIDE)
    probes = windows.withColumn("key", F.explode(_block_keys(blocks)))
    candidate_dfs = (
        probes.join(F.broadcast(index.filter(shard == shard_id)), "key")
        .filter(hamming_distance("fingerprint", "item_print") <= radius)
        .select("version", "item")
        .distinct()
        for shard_id in range(n_shards)
    )
    return list(map(materialize, candidate_dfs))


def _search_shingles(
    docs: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Materialize the ``(version, item)`` pairs sharing one of the item's highest-weight shingles.

    This is prefix filtering: enough are selected that the rest cannot reach ``min_similarity``.
    """
    prefix_shingles = weights.filter(
        F.expr("(total - heavier) / total") >= min_similarity
    )
    doc_shingles = _explode_shingles(
        docs.select("version", tokenise_words("text").alias("words"))
    )
    pairs = doc_shingles.join(
        materialize_lookup(prefix_shingles.select("item", "shingle")), "shingle"
    )
    return materialize(pairs.select("version", "item").distinct())


def _block_keys(blocks: list[range]) -> Column:
    """Build a join key per ``fingerprint`` block, packing window size, block offset and bits."""
    size = F.col("size").cast("long")
    prefixes = (F.shiftleft(size * BITS + block.start, BITS // 2) for block in blocks)
    values = (gather_bits(F.col("fingerprint"), [block]) for block in blocks)
    return F.array(
        *(prefix.bitwiseOR(value) for prefix, value in zip(prefixes, values))
    )


def _build_window_index(windows: DataFrame, blocks: list[range]) -> DataFrame:
    """Index each window by its block keys and all their single-bit variants."""
    flip_masks = F.lit([0, *(1 << bit for bit in range(max(map(len, blocks))))])
    return (
        windows.withColumn("key", F.explode(_block_keys(blocks)))
        .withColumn("flip", F.explode(flip_masks))
        .selectExpr("key ^ flip AS key", "fingerprint AS item_print", "item")
    )


def _explode_shingles(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start offset in ``at``."""
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("at") + k) for k in range(SHINGLE_WORDS))
    )
    offsets = F.when(_n_shingles() > 0, F.sequence(F.lit(0), _n_shingles() - 1))
    return rows.withColumn("at", F.explode(offsets)).withColumn("shingle", shingle)


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Compute the TF-IDF ``weight`` per item and shingle, and each item's ``total`` weight.

    ``heavier`` is the cumulative weight of the item's preceding shingles, in descending weight
    order. Weights are integers so that sums are exact.
    """
    shingles = _explode_shingles(items.withColumn("n_shingles", _n_shingles()))
    term_freqs = shingles.groupBy("item", "item_id", "n_shingles", "shingle").count()
    doc_freqs = term_freqs.groupBy("shingle").agg(F.count("*").alias("holders"))
    idf = F.round(100 * F.log1p(items.count() / F.col("holders"))).cast("long")
    weights = term_freqs.join(doc_freqs, "shingle").withColumn(
        "weight", F.col("count") * idf
    )
    by_item = Window.partitionBy("item")
    running_total = F.sum("weight").over(by_item.orderBy(F.desc("weight"), "shingle"))
    return weights.drop("count", "holders").withColumns(
        {
            "total": F.sum("weight").over(by_item),
            "heavier": running_total - F.col("weight"),
        }
    )


def _compute_similarities(
    docs: DataFrame, candidates: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute each candidate's exact passage similarity at every ``start`` where it may change."""
    candidate_docs = docs.join(
        materialize_lookup(candidates.select("version").distinct()), "version", "semi"
    )
    keys = ["version", "doc_id", "item", "item_id"]
    matches = (
        _explode_shingles(
            candidate_docs.select(
                "version", "doc_id", tokenise_words("text").alias("words")
            )
        )
        .join(weights, "shingle")
        .join(broadcast_if_small(candidates), ["version", "item"], "semi")
        .select(*keys, "n_shingles", "shingle", "at", "weight", "total")
        .distinct()
    )
    # Only the first occurrence of a shingle within a passage counts.
    prev_offset = F.lag("at", default=-1).over(
        Window.partitionBy(*keys, "shingle").orderBy("at")
    )
    matched_weight = F.sum("weight").over(Window.partitionBy(*keys).orderBy("start"))
    return (
        matches.withColumn(
            "enters", F.greatest(prev_offset, F.col("at") - F.col("n_shingles")) + 1
        )
        .selectExpr(
            *keys,
            "total",
            "stack(2, enters, weight, at + 1, -weight) AS (start, weight)",
        )
        .select(*keys, "start", (matched_weight / F.col("total")).alias("similarity"))
    )
