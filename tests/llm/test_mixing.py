import random
from collections import Counter

import pytest

from arpent.llm import queries
from arpent.llm.mixing import cyclic_weights, plan_mix
from arpent.sources.tables import create_small_table
from tests.llm.support import documents, make_edge_case_documents, random_text, words_of
from tests.support import session_settings, values


def make_weights(spark, **weights):
    return create_small_table(spark, list(weights.items()), "source string, weight int")


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "", None, source) for source in ("b", None, "é", "Z", "b", "😀", "ｚ")],
    )
    expected = [("Z", 5), ("b", 2), ("é", 1), ("ｚ", 5), ("😀", 2), (None, 1)]
    assert values(cyclic_weights(docs, (5, 2, 1)), "source", "weight") == expected


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "unweighted": 200}
    docs = documents(
        spark, [(n, random_text(n, n), None, source) for source, n in sizes.items()]
    )
    allocation = plan_mix(docs, make_weights(spark, a=6, b=1, c=1, d=2)).allocation()
    assert values(allocation, "source", "target", "taken") == [
        ("a", 30, 30),
        ("b", 300, 300),
        ("c", 870, 870),
        ("d", 0, 0),
        ("unweighted", 0, 0),
    ]


def test_mix_meets_word_budgets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices("abc", [6, 3, 1], k=900)
    rows = [
        (n, random_text(n, rng.randrange(30)) + "\n", None, source)
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = make_weights(spark, a=1, b=3, c=1)
    mix = plan_mix(docs, weights)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_mix = plan_mix(docs.repartition(7), weights)
    assert values(mix.allocation(), "*") == values(repartitioned_mix.allocation(), "*")

    allocation = mix.allocation().toPandas()
    for _, group in allocation.groupby("source"):
        assert group["taken"].sum() == pytest.approx(group["target"].iloc[0], abs=0.5)
        epochs = (group["taken"] / group["size"]).dropna()
        assert epochs.max() - epochs.min() <= 1 and (epochs % 1 > 0).sum() <= 1
    word_counts = Counter()
    for row in mix.documents().collect():
        assert rows[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == Counter(dict(zip(allocation["doc_id"], allocation["taken"])))


def test_sample_mix_preserves_corpus_size(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toPandas()
    assert result["taken"].sum() == pytest.approx(result["size"].sum(), abs=10)
    assert (result["taken"] <= 3 * result["size"]).all()


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    mix = plan_mix(docs, cyclic_weights(docs, (1,)))
    expected = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 119_600),
        *[(n, 120) for n in (5, 5, 6, 6, None)],
    ]
    assert values(mix.allocation(), "doc_id", "taken") == expected
    mixed_rows = mix.documents().collect()
    assert sum(len(words_of(row.text)) for row in mixed_rows) == 120_200
    assert {(row.epoch, row.draw) for row in mixed_rows} == {
        (n, "theirs") for n in range(3)
    }

    duplicates_df = documents(spark, [(1, "a b c d", None, "s")] * 2)
    assert values(
        plan_mix(duplicates_df, make_weights(spark, s=1), 0.75).allocation(), "taken"
    ) == [3, 3]
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, cyclic_weights(empty_df, (1,))).allocation().isEmpty()
