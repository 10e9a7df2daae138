import pytest

import corpus_pipeline
from arpent.llm import batches, frames, language, pseudonyms
from arpent.llm.tables import TABLE_SCHEMAS
from arpent.scratch import materialize
from arpent.sources.tables import create_small_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
    words_of,
)
from tests.support import session_settings

BENCHMARK_ITEM = random_text("benchmark item", 30)
# Synthetic address, not real PII.
EMAIL_ADDRESS = "jo.bloggs@example.com"


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_small_table(
        spark, [(1, BENCHMARK_ITEM)], TABLE_SCHEMAS["benchmark"]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    injected_rows = [
        (10, random_text("foreign", 50, "αβγδε"), None, "web"),
        (11, LONG_TEXT + " with an ending", "xx", "web"),
        (
            12,
            f"{random_text(1, 80)} {BENCHMARK_ITEM} {random_text(2, 80)}",
            "xx",
            "web",
        ),
        (13, f"{random_text(3, 50)} {EMAIL_ADDRESS}", "xx", "web"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + injected_rows))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = docs.collect()
        assert docs.columns == columns and {row.score for row in outputs[name]} == {
            "theirs"
        }

    def get_doc_ids(stage_name):
        return sorted(row.doc_id or 0 for row in outputs[stage_name])

    def count_words(stage_name):
        return sum(len(words_of(row.text)) for row in outputs[stage_name])

    assert get_doc_ids("language_id") == [0, 4, 5, 5, 6, 6, 11, 12, 13]
    assert get_doc_ids("near_dedup") == [0, 4, 5, 6, 6, 12, 13]
    assert (
        get_doc_ids("decontamination")
        == get_doc_ids("pseudonyms")
        == [0, 4, 5, 6, 6, 13]
    )
    assert not any(EMAIL_ADDRESS in row.text for row in outputs["source_mix"])
    assert (
        count_words("source_mix") == count_words("pseudonyms")
        and get_doc_ids("source_mix").count(13) == 3
    )
    assert all(row.n_chars == len(row.text) for row in outputs["source_mix"])


def test_empty_corpus_produces_empty_output(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


@pytest.mark.parametrize("name", ["language_id", "near_dedup", "pseudonyms"])
def test_stage_limits_arrow_batch_size(spark, data_dir, monkeypatch, name):
    original_slices = batches.slices

    def slice_with_size_check(texts):
        if texts.nbytes > 3 * 2**20:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return original_slices(texts)

    for module in (frames, language, pseudonyms):
        monkeypatch.setattr(module, "slices", slice_with_size_check)
    docs = spark.range(600, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('some made up words ', 500) AS text", "'xx' AS lang"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, materialize(docs), data_dir
        )
        assert materialize(result_df).count() == (1 if name == "near_dedup" else 600)
