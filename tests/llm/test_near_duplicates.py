import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from arpent.llm import hamming_trie, queries
from arpent.llm.hamming_trie import link_close_keys
from arpent.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from arpent.llm.tables import read_table
from arpent.scratch import materialize
from arpent.sources.tables import create_small_table
from tests.llm.support import documents, make_edge_case_documents, random_text, words_of
from tests.support import values


def reference_simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its component."""
    labels = np.arange(len(adjacency))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
    return labels.tolist()


def within(keys, max_distance):
    keys = np.array(keys, np.uint64)
    return np.bitwise_count(keys[:, None] ^ keys) <= max_distance


def test_simhash_matches_reference():
    short_texts = ["", " \x0b", "One", "É a\xa0b", "A b\x1cc d\te f", "a b c d"]
    for text in [*short_texts, "a " * 70_000, random_text(0, 99)]:
        assert simhash(text.encode(), 3) == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "keys_per_node"), [(3, 10_000), (0, 10_000), (4, 100)]
)
def test_trie_join_components_match_brute_force(
    spark, monkeypatch, distance, keys_per_node
):
    monkeypatch.setattr(hamming_trie, "MAX_KEYS_PER_NODE", keys_per_node)
    monkeypatch.setattr(hamming_trie, "_MAX_PAIRS_AT_ONCE", 500)
    rng = random.Random(distance)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(1200):
        base_key = rng.choice([keys[2], rng.choice(keys), rng.choice(keys)])
        keys.append(
            base_key ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    keys = list(set(keys))
    index_by_key = {key - 2**64 * (key >> 63): n for n, key in enumerate(keys)}

    adjacency = np.eye(len(keys), dtype=bool)
    keys_df = materialize(
        create_small_table(spark, list(zip(index_by_key)), "key long")
    )
    for a, b in link_close_keys(keys_df, distance).collect():
        adjacency[index_by_key[a], index_by_key[b]] = adjacency[
            index_by_key[b], index_by_key[a]
        ] = True
    assert reference_connected_components(adjacency) == reference_connected_components(
        within(keys, distance)
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir, tmp_path):
    texts = values(read_table(spark, sample_dir, "documents"), "text")
    texts += [
        f"{text} {random_text(n, n)}" for text in texts[::20] for n in range(1, 6)
    ]
    random.Random(0).shuffle(texts)
    docs = documents(spark, texts)
    doc_ids = range(len(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [simhash(text.encode(), 3) for text in texts]
    component_ids = reference_connected_components(within(fingerprints, 3))
    assert len(set(component_ids)) < len(set(fingerprints))
    actual = values(queries.near_duplicate_groups(spark, str(tmp_path)), "*")
    assert actual == list(
        zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )
    assert values(drop_near_duplicates(docs), "doc_id") == sorted(set(component_ids))


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    groups = values(near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (6, 6),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "rank") == [
        (n, "theirs") for n in (1, 4, 5, 6, 6, None)
    ]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
