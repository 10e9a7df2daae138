import random
import re

import pytest
from xxhash import xxh64_intdigest

from arpent.llm.fingerprints import (
    count_within_radius,
    find_within_radius,
    fingerprint_documents,
)
from arpent.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import executed_plan, values


def plain_simhash(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    shingles = [
        " ".join(words[i : i + 3]).encode() for i in range(max(len(words) - 2, 1))
    ]
    weighted_hashes = [
        (xxh64_intdigest(shingle, 42), min(len(shingle), 32)) for shingle in shingles
    ]
    return sum(
        (sum(w if h >> b & 1 else -w for h, w in weighted_hashes) > 0) << b
        for b in range(64)
    )


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        "One",
        "Été, ÉTÉ!",
        "a b c " * 3 + "d",
        "x" * 999 + " y z w v u",
        random_text(1, 300),
        "?!",
    ]
    result_df = fingerprint_documents(documents(spark, texts))
    assert [value % 2**64 for _, value in values(result_df, "*")] == list(
        map(plain_simhash, texts)
    )
    assert not re.search("Python|Arrow", executed_plan(result_df))


def test_hamming_distance_grows_with_edit_size(spark):
    words = random_text(2, 2000).split()
    replacements = random_text(3, 2000).split()
    texts = [
        " ".join(replacements[:n_changed] + words[n_changed:])
        for n_changed in (0, 10, 500, 2000)
    ]
    actual = values(fingerprint_documents(documents(spark, texts)), "*")
    original, *edited = (fingerprint for _, fingerprint in actual)
    small_edit_dist, large_edit_dist, rewrite_dist = (
        ((original ^ other) % 2**64).bit_count() for other in edited
    )
    assert small_edit_dist <= 5 < large_edit_dist <= 22 < rewrite_dist


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_radius_search_returns_each_match_once(spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 40
    ]
    rows = [(n, value - 2**63) for n, value in enumerate(fingerprints)] + [(-1, None)]
    df = create_small_table(spark, rows, "doc_id long, fingerprint long")
    pairs = {
        (a - 2**63, b - 2**63, (a ^ b).bit_count())
        for a in fingerprints
        for b in fingerprints
    }
    expected = sorted(pair for pair in pairs if pair[2] <= radius)
    assert values(find_within_radius(df, df, radius), "*") == expected

    neighbour_ids = [
        n
        for n, value in enumerate(fingerprints)
        if (value ^ fingerprints[77]).bit_count() <= radius
    ]
    counts_df = count_within_radius(df.filter("doc_id = 77"), df, radius)
    assert values(counts_df, "n_within_radius", "first_within_radius") == [
        (len(neighbour_ids), neighbour_ids[0])
    ]


def test_handles_edge_cases(spark):
    actual = fingerprint_documents(make_edge_case_documents(spark)).collect()
    expected = {(doc_id, plain_simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS}
    assert {(doc_id, value % 2**64) for doc_id, value in actual} == expected
    assert len(actual) == len(expected) and (1, 0) in expected
    empty_df = fingerprint_documents(documents(spark, []))
    assert empty_df.isEmpty() and find_within_radius(empty_df, empty_df).isEmpty()
