"""Link 64-bit keys within a given Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes, counts the bits that differ between their prefixes, and
prunes a pair once the count exceeds the error budget. Two keys within distance ``d`` differ by at
most ``d // 2`` bits in one of their halves. Building a second trie with the halves swapped therefore
lets the top 32 levels of each trie, where nodes are dense, use only half the budget.

Spark joins traverse the top levels. A node pair is handed to a task once both nodes are small
enough, so dense regions are split further and task input stays bounded regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.scratch import broadcast_if_small, materialize

KEY_BITS = 64
MAX_KEYS_PER_NODE = 20_000
_BITS_PER_STEP = 4
_MAX_PAIRS_AT_ONCE = 2**16


def link_close_keys(keys: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct ``key`` values of a materialized DataFrame.

    Two keys are connected if and only if a path of steps of at most ``max_distance`` bits joins
    them. Each task emits a spanning forest of its matches rather than every matching pair.
    """
    key_rotations = F.expr(
        "array(key, shiftleft(key, 32) | shiftrightunsigned(key, 32))"
    )
    members = keys.select(F.posexplode(key_rotations).alias("trie", "key"))
    pairs = keys.sparkSession.range(2).selectExpr(
        "int(id) AS trie", "0L AS a", "0L AS b"
    )
    subtries = []
    for depth in range(_BITS_PER_STEP, KEY_BITS + 1, _BITS_PER_STEP):
        members = members.withColumn(
            "node", F.shiftrightunsigned("key", KEY_BITS - depth)
        )
        nodes = materialize(members.groupBy("trie", "node").count())
        pairs = materialize(
            _expand_node_pairs(pairs, nodes, error_budget(depth, max_distance))
        )
        subtries.append(_with_members(pairs.filter("small"), members))
        pairs = pairs.filter("NOT small")
        if pairs.isEmpty():
            break
        members = materialize(_filter_paired_members(pairs, members))
    subtrie_pairs = reduce(DataFrame.unionByName, subtries)
    return subtrie_pairs.mapInArrow(
        partial(_link_subtries, max_distance), "a long, b long"
    )


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of ``depth`` bits."""
    return max_distance // 2 if depth <= KEY_BITS // 2 else max_distance


def join_subtries(
    keys: np.ndarray, a: range, b: range, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join two subtries, given as ranges of the sorted ``keys``, and yield matching indices.

    Each node is represented by the index range of its keys. Node pairs are expanded one level at a
    time in bounded batches. A pair of single-key nodes is compared directly by Hamming distance.
    """
    prefix_sums_by_depth: dict[int, np.ndarray] = {}
    stack = [(0, np.array([[a.start], [a.stop], [b.start], [b.stop], [0]], np.int32))]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (np.bitwise_count(keys[left] ^ keys[right]) <= max_distance) & (
            left != right
        )
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        if depth not in prefix_sums_by_depth:
            bits = (keys >> KEY_BITS - 1 - depth & 1).astype(np.int32)
            prefix_sums_by_depth[depth] = np.append(0, bits).cumsum(dtype=np.int32)
        prefix_sums = prefix_sums_by_depth[depth]
        a_start, a_end, b_start, b_end, errors = pairs[:, ~is_leaf_pair]
        a_split = a_end - prefix_sums[a_end] + prefix_sums[a_start]
        b_split = b_end - prefix_sums[b_end] + prefix_sums[b_start]
        children = np.block(
            [
                [a_start, a_start, a_split, a_split],
                [a_split, a_split, a_end, a_end],
                [b_start, b_split, b_start, b_split],
                [b_split, b_end, b_split, b_end],
                [errors, errors + 1, errors + 1, errors],
            ]
        )
        a_start, a_end, b_start, b_end, errors = children
        is_valid_pair = (a_start < a_end) & (b_start < b_end) & (a_start <= b_start)
        children = children[
            :, is_valid_pair & (errors <= error_budget(depth + 1, max_distance))
        ]
        for start in range(0, children.shape[1], _MAX_PAIRS_AT_ONCE):
            stack.append((depth + 1, children[:, start : start + _MAX_PAIRS_AT_ONCE]))


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, max_errors: int
) -> DataFrame:
    """Expand each pair into its descendant pairs in ``nodes`` within ``max_errors`` bits."""
    for side in "ab":
        children = broadcast_if_small(nodes).selectExpr(
            "trie",
            f"node >>> {_BITS_PER_STEP} AS {side}",
            "node",
            f"count AS count_{side}",
        )
        pairs = (
            pairs.join(children, ["trie", side])
            .drop(side)
            .withColumnRenamed("node", side)
        )
    return pairs.filter(f"a <= b AND bit_count(a ^ b) <= {max_errors}").selectExpr(
        "trie", "a", "b", f"greatest(count_a, count_b) <= {MAX_KEYS_PER_NODE} AS small"
    )


def _filter_paired_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    paired_nodes = pairs.selectExpr("trie", "explode(array(a, b)) AS node").distinct()
    return members.join(paired_nodes, ["trie", "node"], "left_semi")


def _with_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Collect the keys under both nodes for each pair of small nodes."""
    node_keys = _filter_paired_members(pairs, members).groupBy("trie", "node")
    node_keys = node_keys.agg(F.collect_list("key").alias("below"))
    for side in "ab":
        side_keys = node_keys.selectExpr(
            "trie", f"node AS {side}", f"below AS below_{side}"
        )
        pairs = pairs.join(side_keys, ["trie", side])
    return pairs.select("trie", "below_a", "below_b")


def _link_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for trie, *key_lists in zip(*batch.columns):
            key_arrays = (
                key_list.values.to_numpy().view(np.uint64) for key_list in key_lists
            )
            lower, upper = sorted(key_arrays, key=np.min)
            keys = np.union1d(lower, upper)
            a = range(len(lower))
            b = range(len(keys) - len(upper), len(keys))
            roots = np.arange(len(keys))
            for left, right in join_subtries(keys, a, b, max_distance):
                roots = _union_sets(roots, left, right)
            original_keys = (keys << 32 | keys >> 32 if trie.as_py() else keys).view(
                np.int64
            )
            is_child = keys != keys[roots]
            yield pa.record_batch(
                {"a": original_keys[roots[is_child]], "b": original_keys[is_child]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair (union-find with full path compression)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
