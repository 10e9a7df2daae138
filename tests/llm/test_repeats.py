import random

import duckdb
import numpy as np
import pytest

from arpent.llm import batches, queries
from arpent.llm.batches import splitmix64_finalise
from arpent.llm.recompression import iter_recompression_steps, window_anchors
from arpent.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, executed_plan, session_settings, values


def make_repetitive_sequence(rng, n_symbols):
    """Generate overlapping and periodic copies of one passage, separated by random symbols."""
    passage = rng.choices(range(n_symbols), k=60)
    sequence = []
    for _ in range(10):
        sequence += rng.choices(range(n_symbols), k=rng.randrange(5))
        sequence += passage[rng.randrange(10) : rng.randrange(11, 60)] * rng.randint(
            1, 3
        )
    return sequence


def reference_remove_repeats(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


def test_recompression_steps_cover_input_without_symbol_collisions():
    sequence = make_repetitive_sequence(random.Random(0), 3)
    expansions = {}
    for symbols, _ in iter_recompression_steps(
        splitmix64_finalise(np.array(sequence, np.uint64) + 1), 8
    ):
        assert [0, *symbols.end] == [*symbols.start, len(sequence)]
        for symbol, start, end in zip(symbols.name, symbols.start, symbols.end):
            assert (
                expansions.setdefault(symbol, sequence[start:end])
                == sequence[start:end]
            )
    assert len(symbols.name) < len(sequence) / 5


@pytest.mark.parametrize("window", [1, 3, 12, 20, 50])
def test_duplicate_windows_map_to_distinct_occurrences_of_same_anchor(window):
    rng = random.Random(window)
    for trial in range(150):
        sequence = make_repetitive_sequence(rng, rng.choice([1, 2, 3, 50]))
        first_offsets = {}
        anchors, occurrence_ids = window_anchors(
            splitmix64_finalise(np.array(sequence, np.uint64) + trial), window
        )
        for start, anchor in enumerate(anchors):
            first = first_offsets.setdefault(
                tuple(sequence[start : start + window]), start
            )
            assert anchor == anchors[first] and (
                occurrence_ids[start] == occurrence_ids[first]
            ) == (start == first)


@pytest.mark.parametrize("window", [4, 20])
def test_remove_repeats_matches_reference(spark, monkeypatch, window):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rng, texts = random.Random(window), []
    for n_symbols in (1, 2, 3, 5, 1000, 1000):
        words = [
            f"é{symbol}" * (symbol % 4 + 1)
            for symbol in make_repetitive_sequence(rng, n_symbols)
        ]
        for _ in range(30):
            excerpt = words[
                (start := rng.randrange(len(words))) : start + rng.randrange(150)
            ]
            texts.append(
                "".join(rng.choice([" ", " ", "\n", "\t "]) + word for word in excerpt)
            )
    rng.shuffle(texts)
    docs = documents(
        spark, [(n * 10**15 - 10**17, text) for n, text in enumerate(texts)]
    )

    actual = remove_repeats(docs.repartition(5), window).orderBy("doc_id").collect()
    assert [words_of(row.text) for row in actual] == reference_remove_repeats(
        texts, window
    )
    for row, text in zip(actual, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(end - start for start, end in row.removed)


def test_preserves_whitespace_and_shuffles_text_once(spark):
    passage = random_text("shared", 25)
    docs = documents(
        spark, [passage, f"Title\n\n{passage}\nThe  end\n", passage.upper()]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeats(docs)
        assert executed_plan(result_df).count("LocalTableScan") == 1
    texts = [text for _, text in values(result_df, "doc_id", "text")]
    assert texts == [passage, "Title\n\nThe  end\n", passage.upper()]


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_handles_edge_cases(spark):
    actual = values(
        remove_repeats(make_edge_case_documents(spark)), "doc_id", "text", "n_removed"
    )
    assert actual == [(doc_id, text or "", 0) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_null_id_rows_pass_through_without_partition_skew(spark):
    text = random_text("nameless", 30) + "\x0b\xa0"
    docs = documents(spark, [(None, text)] * 200 + [(None, None), (1, text), (2, text)])
    actual = (
        remove_repeats(docs).selectExpr("*", "spark_partition_id() AS task").collect()
    )
    assert {row.doc_id: row.n_removed for row in actual if row.doc_id} == {1: 0, 2: 31}
    null_id_rows = [row for row in actual if row.doc_id is None]
    assert (
        sorted(row[1:5] for row in null_id_rows)
        == [("", 0, 0, [])] + [(text, 31, 0, [])] * 200
    )
    assert len({row.task for row in null_id_rows}) == docs.rdd.getNumPartitions() > 1
