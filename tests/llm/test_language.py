import numpy as np
import pyarrow as pa
import pytest

from arpent.llm import language, queries
from arpent.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from arpent.llm.tables import read_table
from tests.llm.support import documents, make_edge_case_documents, random_text
from tests.support import values

# Ten synthetic languages, so the bit-packed Bloom filters need more than one byte per slot.
ALPHABETS = [
    *("abcdefghijklmnopqrstuvwxyz"[n : n + 5] for n in range(0, 24, 3)),
    "абвгд",
    "日本語文",
]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).where("held_out")
    result = predictions.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).toPandas()
    assert len(result) > 200 and (result["lang_pred"] == result["lang"]).mean() > 0.98
    assert result["score"].between(0, 1).all()


def test_identifies_known_languages_and_rejects_unknown(spark):
    train_rows = [
        (n, random_text(n, 2000, alphabet), alphabet)
        for n, alphabet in enumerate(ALPHABETS)
    ]
    filters = fit_language_filters(documents(spark, train_rows))
    test_texts = [
        random_text("new", 12, alphabet).upper() for alphabet in [*ALPHABETS, "αβγδε"]
    ]
    actual = values(
        identify_languages(documents(spark, test_texts), filters), "doc_id", "lang_pred"
    )
    assert actual[:-1] == list(enumerate(ALPHABETS))
    assert values(
        filter_by_language_score(documents(spark, test_texts), filters), "doc_id"
    ) == list(range(10))

    unbatched_scores = np.vstack(
        [filters.shares(pa.array([text])) for text in ["", "a", *test_texts, "!"]]
    )
    assert np.array_equal(
        filters.shares(pa.array(["", "a", *test_texts, "!"])), unbatched_scores
    )


def test_scores_are_corrected_for_false_positive_rate():
    fill_ratios = np.array([0.1, 0.8])
    bits = np.random.default_rng(0).random((2**language.SLOT_BITS, 2)) < fill_ratios
    slots = np.packbits(bits, axis=1, bitorder="little").T
    filters = LanguageFilters(
        ("sparse", "crowded"), slots, fill_ratios**language.PROBES
    )
    text = random_text(0, 20_000, "abcdefghijklmnopqrstuvwxyz")
    assert filters.shares(pa.array([text]))[0] == pytest.approx([0, 0], abs=0.02)


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    filters = fit_language_filters(docs)
    actual = values(
        identify_languages(docs, filters), "doc_id", "lang_pred", "score > 0"
    )
    assert [row[1:] for row in actual] == [("und", False)] * 3 + [("xx", True)] * 6
    assert values(filter_by_language_score(docs, filters), "score") == ["theirs"] * 6
    assert values(
        identify_languages(documents(spark, ["12 €…"]), filters), "lang_pred"
    ) == ["und"]

    empty_filters = fit_language_filters(documents(spark, []))
    assert set(
        values(identify_languages(docs, empty_filters), "lang_pred", "score")
    ) == {("und", 0)}
    assert filter_by_language_score(docs, empty_filters).count() == 6
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_breaks_ties_by_most_frequent_language(spark):
    train_df = documents(
        spark, [(1, "same", "aa"), (2, "same", "bb"), (3, "same", "bb")]
    )
    predictions = identify_languages(train_df, fit_language_filters(train_df))
    assert values(predictions, "lang_pred") == ["bb"] * 3
