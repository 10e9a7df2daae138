"""Each test writes a few input batches and restarts its job from the checkpoint for each batch."""

import datetime as dt
import os

import pytest

from arpent import schemas
from arpent.operators.incomes import commune_incomes
from arpent.plans.ingest import ingest_files
from arpent.plans.merge import SalesLedger
from arpent.sources.datasets import Store
from arpent.streaming import feed, files
from arpent.streaming.runner import STATE_SETTINGS, run_available_now
from tests.support import (
    CELLAR,
    SECOND_FLAT,
    assert_same_rows,
    make_df,
    make_lines,
    priced,
    transaction_text,
    values,
)


@pytest.fixture
def checkpoint(tmp_path):
    return tmp_path / "checkpoint"


@pytest.fixture
def feeding(spark, tmp_path, checkpoint):
    """Return a factory for functions that append lines to the feed and run a job until it is idle."""
    landing_dir = str(tmp_path / "landing")

    def make_sender(job):
        def send(*overrides, settle=False):
            if overrides:
                make_lines(spark, *overrides, schema=schemas.FEED).write.parquet(
                    landing_dir, mode="append"
                )
            run_available_now(
                spark, job(feed.read_feed(spark, landing_dir)), str(checkpoint), settle
            )

        return send

    return make_sender


def delete_last_commit(checkpoint):
    """Delete the latest commit file to simulate a crash between a batch's output and its commit."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def test_feed_writes_each_line_exactly_once(spark, feeding, checkpoint, tmp_path):
    table_path = str(tmp_path / "table")
    send = feeding(lambda lines: feed.land_feed(lines, table_path))
    send({"src_order": 2}, {"src_order": 2})
    send({"src_order": 1}, {"src_order": 2})
    delete_last_commit(checkpoint)
    send()
    assert values(spark.read.parquet(table_path), "src_order") == [1, 2]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_alert_is_retracted_when_sale_becomes_invalid(spark, feeding, store):
    market = {"departement": "91", "code_commune": "91042", "prix_m2_median": 4000.0}
    medians = [
        {**market, "type_local": "Appartement", "nb_ventes": 20},
        {**market, "type_local": "Maison", "nb_ventes": 19},
    ]
    prices = make_df(spark, medians, schemas.PRICES)
    send = feeding(lambda lines: feed.maintain_price_alerts(lines, prices, store))
    send(*map(priced, [1999, 2000, 8000, 8001]), priced(600, type_local="Maison"))
    alerts = feed.price_alerts(store)
    assert values(alerts.read(), "prix_m2", "side") == [(1999, "low"), (8001, "high")]
    send(priced(8001, src_order=9, **SECOND_FLAT))
    assert values(alerts.read(), "prix_m2", "side") == [(1999, "low")]


def test_late_count_is_corrected_when_earlier_publication_arrives(
    feeding, checkpoint, store
):
    sold_on = dt.datetime(2025, 6, 12, tzinfo=dt.UTC)
    monday = dt.date(2025, 6, 9)
    late_timestamp = sold_on + dt.timedelta(days=91)
    columns = "week_start", "n_sales", "total_value", "n_late"
    send = feeding(lambda lines: feed.maintain_weekly_sales(lines, store))
    send(
        {"published_at": late_timestamp},
        {"published_at": late_timestamp, "date_mutation": None},
    )
    assert values(feed.weekly_sales(store).read(), *columns) == [(monday, 1, 200000, 1)]

    send(
        {
            **CELLAR,
            "src_order": 3,
            "published_at": late_timestamp - dt.timedelta(microseconds=1),
        }
    )
    delete_last_commit(checkpoint)
    send()
    assert values(feed.weekly_sales(store).read(), *columns) == [(monday, 1, 200000, 0)]


def test_valid_files_are_ingested_exactly_once_and_invalid_files_rejected(
    spark, checkpoint, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_ingestion():
        job = files.ingest_arriving_files(
            spark, str(landing_dir), store, files_per_batch=1
        )
        run_available_now(spark, job, str(checkpoint))

    (landing_dir / "b 2025.txt").write_text(transaction_text({}, {}))
    (landing_dir / "refused.txt").write_text("Commune\nBOISCLAIR\n")
    # Synthetic malformed files: one with an oversized header line, and one that is not valid gzip.
    (landing_dir / "stray.txt").write_text("x" * 140_000)
    (landing_dir / "torn.gz").write_text("no gzip at all")
    run_ingestion()
    (landing_dir / "a_2024.txt").write_text(transaction_text({}))
    # A file moved into the landing directory keeps its modification time, however old.
    os.utime(landing_dir / "a_2024.txt", (10**9, 10**9))
    run_ingestion()
    delete_last_commit(checkpoint)
    run_ingestion()
    ingested = values(files.raw_lines(store).read(), "file_name", "annee")
    assert ingested == [
        ("a_2024.txt", 2024),
        ("b 2025.txt", 2025),
        ("b 2025.txt", 2025),
    ]
    rejected = values(files.rejected_files(store).read(), "file_name")
    assert rejected == ["refused.txt", "stray.txt", "torn.gz"]


def test_streaming_ingestion_matches_batch_ingestion(
    spark, checkpoint, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines_by_file = {
        "b_2025.txt": [
            priced(1000, commune="LATER NAME"),
            priced(2000),
            priced(3000, **CELLAR),
        ],
        "a_2025.txt": [
            priced(2000, **SECOND_FLAT),
            priced(1000, commune="FIRST"),
            priced(3000),
        ],
    }
    for name, lines in lines_by_file.items():
        (landing_dir / name).write_text(transaction_text(*lines))
        job = files.ingest_arriving_files(
            spark, str(landing_dir), store, SalesLedger(store)
        )
        run_available_now(spark, job, str(checkpoint))

    assert values(store.prices.base.read(), "commune", "prix_m2_median") == [
        ("FIRST", 2000)
    ]
    batch_store = Store(spark, str(tmp_path / "at_once"))
    ingest_files(str(landing_dir), batch_store)
    assert_same_rows(store.prices.read(), batch_store.prices.read())
    assert_same_rows(
        *(
            target.clean_sales.read().drop("src_order")
            for target in (store, batch_store)
        )
    )
