"""Tests for reading delimited text files. The malformed files are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from arpent import scratch
from arpent.schemas import INCOME_HEADER, TRANSACTION_HEADERS
from arpent.sources import textfiles
from arpent.sources.archive import restore_files
from arpent.sources.indicators import read_indicators
from arpent.sources.tables import create_small_table
from arpent.sources.transactions import read_transactions, validate_transactions
from tests.support import (
    executed_plan,
    indicator_text,
    session_settings,
    transaction_text,
    values,
)

HEADERS = list(TRANSACTION_HEADERS)


def make_numbered_lines(count, start=0):
    return [{"no_voie": str(n)} for n in range(start, start + count)]


def street_numbers_in_file_order(lines):
    return [int(number) for _, number in values(lines, "src_order", "no_voie")]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    reordered_headers = ["Note", *reversed(HEADERS)]
    (tmp_path / "a_2024.txt").write_text(
        "\ufeff" + transaction_text({"voie": '"A|""B"""'})
    )
    (tmp_path / "b [2025].txt").write_text(
        transaction_text({"voie": "NA"}, {"voie": " NA "}, headers=reordered_headers),
        newline="\r\n",
    )
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress(transaction_text({"voie": "C"}).encode())
    )
    (tmp_path / "_SUCCESS").touch()

    result = read_transactions(spark, str(tmp_path))
    assert result.refused.isEmpty()
    assert values(result.lines, "file_name", "annee", "voie", "date_mutation") == [
        ("a_2024.txt", 2024, 'A|"B"', "12/06/2025"),
        ("b [2025].txt", 2025, " NA ", "12/06/2025"),
        ("b [2025].txt", 2025, None, "12/06/2025"),
        ("c.txt.gz", None, "C", "12/06/2025"),
    ]
    assert values(
        read_transactions(spark, str(tmp_path), years=[2024]).lines, "annee"
    ) == [2024]


def test_random_text_round_trips_through_quoting(spark, tmp_path):
    rng = random.Random(4)
    tokens = ["a", "é", '"', '""', "|", " ", "\t", "\\", "'", "#", ","]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in HEADERS]
        for _ in range(2000)
    ]

    def encode_field(text):
        must_quote = "|" in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    path = tmp_path / "noise.txt"
    path.write_text(
        "\n".join("|".join(map(encode_field, row)) for row in [HEADERS, *rows])
    )
    lines = read_transactions(spark, str(path)).lines
    actual = values(lines, "src_order", *TRANSACTION_HEADERS.values())
    assert [[text or "" for text in row[1:]] for row in actual] == rows
    report = validate_transactions(spark, str(path))
    assert values(report, "n_rows", "n_short", "n_long") == [(2000, 0, 0)]


def test_file_with_missing_columns_is_rejected_and_logged(spark, tmp_path, caplog):
    (tmp_path / "short.txt").write_text(transaction_text({}, headers=HEADERS[2:]))
    result = read_transactions(spark, str(tmp_path / "*.txt"))
    assert result.lines.isEmpty()
    assert tuple(result.refused.first()) == (
        "short.txt",
        "Date mutation,No disposition",
    )
    assert "short.txt" in caplog.text


@pytest.mark.parametrize("read_through", [2**20, 0])
def test_rejects_malformed_files_and_reads_valid_file(
    spark, tmp_path, monkeypatch, read_through
):
    monkeypatch.setattr(textfiles, "MAX_BYTES_READ_THROUGH", read_through)
    (tmp_path / "good é+%41.txt").write_text(
        transaction_text(*make_numbered_lines(25_000))
    )
    (tmp_path / "stray.txt").write_text("x" * 140_000)
    (tmp_path / "torn.txt.gz").write_bytes(b"no gzip at all")
    result = read_transactions(spark, str(tmp_path))
    assert values(result.refused, "file_name") == ["stray.txt", "torn.txt.gz"]
    assert values(result.lines.groupBy("file_name").count(), "file_name", "count") == [
        ("good é+%41.txt", 25_000)
    ]


def test_scan_and_validation_agree_on_wide_and_nearly_blank_lines(spark, tmp_path):
    wide_text = transaction_text({}).rstrip("\n") + "|surplus" * 21_000
    (tmp_path / "odd.txt").write_text(
        f"{wide_text}\n\x0c\n \t\n\x1a\n{transaction_text()}"
    )
    lines = read_transactions(spark, str(tmp_path)).lines
    assert values(lines, "date_mutation") == [
        "\x0c",
        "\x1a",
        "12/06/2025",
        "Date mutation",
    ]
    report = validate_transactions(spark, str(tmp_path))
    assert values(report, "n_rows", "n_blank", "n_short", "n_long") == [(4, 1, 2, 1)]


def test_hidden_file_is_read_only_by_explicit_path(spark, tmp_path):
    path = tmp_path / "_a 2025.txt.gz"
    path.write_bytes(gzip.compress(transaction_text({}).encode()))
    assert read_transactions(spark, str(tmp_path)).lines.isEmpty()
    lines = read_transactions(spark, str(path), years=[2025]).lines
    assert values(lines, "file_name", "annee") == [(path.name, 2025)]


def test_explicit_year_overrides_file_name(spark, tmp_path):
    for name in ("sales.txt", "sales_2019.txt"):
        (tmp_path / name).write_text(transaction_text({}))
    lines = read_transactions(
        spark, str(tmp_path), years=[2025], stated_year=2024
    ).lines
    assert values(lines, "annee") == [2024, 2024]


def test_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command, *args, **kwargs):
        call_counts[-1] += command.startswith("c\n")
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", count_and_send)
    for file_count in (1, 100):
        call_counts.append(0)
        for n in range(file_count):
            (tmp_path / f"{n}.txt").write_text(transaction_text({}))
        assert read_transactions(spark, str(tmp_path)).lines.count() == file_count
    assert call_counts[1] <= call_counts[0]


@pytest.mark.parametrize(("limit", "broadcast"), [(10**4, True), (100, False)])
def test_layouts_are_broadcast_only_within_size_limit(
    spark, tmp_path, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", limit)
    (tmp_path / "a.txt").write_text(transaction_text({}))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(read_transactions(spark, str(tmp_path)).lines)
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, str(tmp_path / "absent.txt"))
    with pytest.raises(FileNotFoundError):
        read_indicators(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="2025"):
        read_transactions(spark, str(tmp_path), years=[2025])


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_transactions(spark, str(tmp_path)).lines.isEmpty()
    assert validate_transactions(spark, str(tmp_path)).isEmpty()


def test_input_splits_preserve_row_order_and_counts(spark, tmp_path):
    (tmp_path / "a.txt").write_text(transaction_text(*make_numbered_lines(3)))
    (tmp_path / "b.txt").write_text(
        transaction_text(*make_numbered_lines(500, start=3))
    )
    (tmp_path / "c.txt").write_text(
        transaction_text(*make_numbered_lines(40, start=503))
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, split_conf):
        assert street_numbers_in_file_order(
            read_transactions(spark, str(tmp_path)).lines
        ) == list(range(543))
        assert values(validate_transactions(spark, str(tmp_path)), "n_rows") == [
            3,
            40,
            500,
        ]


def test_validation_counts_blank_short_and_long_lines(spark, tmp_path):
    text = transaction_text({"voie": '"A|B"'}, {"voie": 'A"|"B"'}) + "\n \t\nonly|two\n"
    (tmp_path / "mixed.txt").write_text(text)
    (tmp_path / "void.txt").touch()
    report_cols = "file_name", "accepted", "n_rows", "n_blank", "n_short", "n_long"
    assert values(validate_transactions(spark, str(tmp_path)), *report_cols) == [
        ("mixed.txt", True, 3, 2, 1, 1),
        ("void.txt", False, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(("size", "n_parts"), [(10, 13), (1000, 1)])
def test_restored_part_files_are_read_as_one_file(spark, tmp_path, size, n_parts):
    raw_lines = transaction_text(*make_numbered_lines(120)).splitlines()
    rows_with_gap = list(zip([*range(120), 10**15], raw_lines))
    archive = create_small_table(
        spark, rows_with_gap[::-1], "line_no bigint, raw_line string"
    )
    restore_files(
        archive.withColumn("file_name", F.lit("a/2025.txt")), str(tmp_path), size
    )

    assert len(list(tmp_path.rglob("part-*.txt"))) == n_parts
    lines = read_transactions(spark, str(tmp_path)).lines
    assert street_numbers_in_file_order(lines) == list(range(120))
    report = validate_transactions(spark, str(tmp_path))
    assert values(report, "file_name", "n_rows") == [("a/2025.txt", 120)]


def test_indicators_keep_string_ids_and_require_income_column(spark, tmp_path):
    path = tmp_path / "indicators.csv"
    path.write_text(
        indicator_text(("01053", "21450.5"), ("7", "secret")).replace("2021", "2023")
    )
    with pytest.raises(ValueError, match="Revenu médian"):
        read_indicators(spark, str(path))
    df = read_indicators(spark, str(path), INCOME_HEADER.replace("2021", "2023"))
    assert values(df, "id", "revenu") == [("01053", 21450.5), ("7", None)]
