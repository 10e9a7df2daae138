import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arpent import scratch
from arpent.llm import decontamination, queries
from arpent.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from arpent.llm.fingerprints import bit_blocks
from arpent.llm.tables import TABLE_SCHEMAS, read_table
from arpent.llm.window_fingerprints import WINDOW_SIZES, window_fingerprints
from arpent.sources.tables import create_small_table
from tests.llm.support import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import session_settings, values


def make_benchmark(spark, rows):
    return create_small_table(spark, rows, TABLE_SCHEMAS["benchmark"])


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[k:] for k in range(5))))


def find_leaks_brute_force(texts, items):
    """Scan all item-sized windows and return each (doc, item) pair's best similarity if >= 0.8."""
    counts_by_item = {item_id: Counter(shingles(text)) for item_id, text in items}
    item_freq = Counter(
        shingle for counts in counts_by_item.values() for shingle in counts
    )
    idf = {
        shingle: round(100 * math.log1p(len(items) / n))
        for shingle, n in item_freq.items()
    }
    similarities = {}
    for doc_id, text in texts:
        distinct_shingles = set(doc_shingles := shingles(text))
        for item_id, counts in counts_by_item.items():
            if distinct_shingles & counts.keys():
                weights = {shingle: n * idf[shingle] for shingle, n in counts.items()}
                windows = (
                    set(doc_shingles[i : i + counts.total()])
                    for i in range(len(doc_shingles))
                )
                max_overlap = max(
                    sum(weights.get(s, 0) for s in window) for window in windows
                )
                similarities[doc_id, item_id] = max_overlap / sum(weights.values())
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def assert_matches_brute_force(spark, passages, items, at_least):
    texts = [
        (n, f"{random_text(n, n % 7)} {text} {random_text(-n, n % 5)}")
        for n, text in enumerate(passages)
    ]
    leaks = find_leaks(documents(spark, texts), make_benchmark(spark, items)).collect()
    expected = find_leaks_brute_force(texts, items)
    assert (
        len(leaks) == len(expected) >= at_least
    ), f"found {len(leaks)} of {len(expected)}"
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected


def test_window_fingerprints_match_reference_simhash(spark):
    words = random_text(0, 70).split() + ["same"] * 70
    hashes = [xxh64_intdigest(word, 42) for word in words]
    for i, word in enumerate(words[:-1]):
        if len(word) <= 3:
            hashes[i] = xxh64_intdigest(words[i + 1], hashes[i])
    expected = {
        (start, size): sum(
            (2 * sum(h >> bit & 1 for h in hashes[start : start + size]) > size) << bit
            for bit in range(64)
        )
        for size in WINDOW_SIZES
        for start in range(0, len(words) - size + 1, 3)
    }
    words_df = create_small_table(spark, [(words,), ([],)], "words array<string>")
    actual = window_fingerprints(words_df, WINDOW_SIZES, stride=3).collect()
    assert {(start, size): value % 2**64 for start, size, value in actual} == expected


@pytest.mark.parametrize("radius", [3, 4, 7, 9])
def test_index_matches_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    item_fingerprint = rng.getrandbits(63)
    blocks = bit_blocks(radius // 2 + 1)
    neighbours = {
        item_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for _ in range(3000)
    }
    signed_rows = [(21, value - (value >> 63 << 64)) for value in neighbours]
    windows_df = create_small_table(spark, signed_rows, "size int, fingerprint long")
    item_df = spark.sql(
        f"SELECT 21 AS size, {item_fingerprint} AS fingerprint, 0 AS item, 0 AS start, 0 AS length"
    )
    probes_df = windows_df.withColumn(
        "key", F.explode(decontamination._block_keys(blocks))
    )
    matched_df = probes_df.join(
        decontamination._build_window_index(item_df, blocks), "key", "left_semi"
    )
    assert matched_df.select("fingerprint").distinct().count() == len(neighbours)


@pytest.mark.parametrize("small", [True, False])
def test_detects_injected_leaks_without_false_positives(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", 60_000)
        monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    items = list(enumerate(random_text(f"item {n}", n) for n in [*range(5, 100), 400]))
    texts = []
    for _, text in items:
        words = text.split()
        position = rng.randrange(len(words))
        for passage in (
            text.upper().replace(" ", ",\n"),
            " ".join(words[: math.ceil(0.8 * (len(words) - 4)) + 4]),
            " ".join([*words[:position], "changed", *words[position + 1 :]]),
            " ".join(words[: len(words) // 2]),
        ):
            padding = (random_text(rng.random(), rng.randrange(9)) for _ in range(2))
            texts.append((len(texts), f" {passage} ".join(padding)))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        leaks = find_leaks(
            documents(spark, texts), make_benchmark(spark, items)
        ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks}
    expected = find_leaks_brute_force(texts, items)
    assert actual.items() <= expected.items()
    edited_pairs = {pair for pair in expected if pair[0] % 4 == 2}
    assert expected.keys() - edited_pairs <= actual.keys()
    assert len(edited_pairs & actual.keys()) >= 0.9 * len(edited_pairs) > 50


def test_detects_all_edited_copies_meeting_similarity_threshold(spark):
    # The items and their corrupted copies are synthetic. The last four items are repetitive.
    rng = random.Random(2)
    texts = [random_text(f"item {n}", n) for n in [*range(30, 70, 2), 120, 300]]
    texts += [
        " ".join(rng.choices(random_text(f"few {n}", n).split(), k=80))
        for n in (3, 6, 12, 40)
    ]
    passages = []
    for words in map(str.split, texts):
        for n_removed, n_added in [
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 4),
            (0, 1),
            (0, 3),
            (3, 0),
        ]:
            for n_edits in (1, 2, len(words) // 30):
                edited = list(words)
                for edit in range(n_edits, 0, -1):
                    position = edit * len(words) // (n_edits + 1) + rng.randint(-3, 1)
                    edited[position : position + n_removed] = random_text(
                        rng.random(), n_added
                    ).split()
                passages.append(" ".join(edited))
        passages.append(" ".join(words[len(words) // 2 :] + words[: len(words) // 2]))
    assert_matches_brute_force(spark, passages, list(enumerate(texts)), at_least=300)


def test_downweights_shingles_shared_across_items(spark):
    instruction = random_text("instruction", 40)
    items = [(n, f"{instruction} {random_text(n, 8)}") for n in range(30)]
    docs = documents(spark, [instruction, "so " + items[7][1]])
    leaks = find_leaks(docs, make_benchmark(spark, items))
    assert values(leaks, "doc_id", "item_id", "start", "similarity") == [(1, 7, 1, 1)]


@pytest.mark.parametrize("n_shared, n_own, n_quoted", [(40, 40, 0), (22, 8, 4)])
def test_detects_question_without_shared_instruction(spark, n_shared, n_own, n_quoted):
    instruction = random_text("instruction", n_shared).split()
    questions = [random_text(f"question {n}", n_own) for n in range(1000)]
    items = [
        (n, " ".join([*instruction, question])) for n, question in enumerate(questions)
    ]
    quotes = [
        " ".join([*instruction[n_shared - n_quoted :], text])
        for text in questions[:100]
    ]
    assert_matches_brute_force(
        spark, [" ".join(instruction), *quotes], items, at_least=100
    )


def test_sample_leaks_match_brute_force(spark, sample_dir):
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = find_leaks_brute_force(
        texts, values(read_table(spark, sample_dir, "benchmark"), "*")
    )
    flagged = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert (
        dict(values(flagged, "doc_id", "n_items"))
        == Counter(doc_id for doc_id, _ in expected)
        != {}
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (1, None),
        (2, "a"),
        (3, random_text("second", 39)),
        (4, random_text("nameless", 20)),
    ]
    items += [
        (None, LONG_TEXT[-200:].split(" ", 1)[1]),
        *[(5, random_text("repeated", 30))] * 2,
    ]
    leaks = find_leaks(docs, with_clashing_columns(make_benchmark(spark, items)))
    flagged = values(
        flag_contaminated(docs, leaks).filter("contaminated"), "doc_id", "item_id"
    )
    assert flagged == [(4, None), (5, 5), (5, 5), (6, 3), (None, 4)]
    clean_rows = values(drop_contaminated(docs, leaks), "doc_id", "version")
    assert clean_rows == [(n, "theirs") for n in (1, 2, 3, 6)]
    assert find_leaks(docs, make_benchmark(spark, [])).isEmpty()
