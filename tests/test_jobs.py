from dataclasses import replace

import pytest

from arpent import schemas
from arpent.plans.backfill import YearlyRankings
from arpent.plans.ingest import ingest, quarantine
from arpent.plans.merge import IncomeDimension, SalesLedger
from arpent.plans.reconcile import reconcile
from arpent.sources.amendments import MergeOnReadDataset
from arpent.sources.datasets import Store
from arpent.sources.tables import read_table
from arpent.streaming.files import raw_lines
from tests.support import (
    CELLAR,
    SECOND_FLAT,
    SHOP,
    list_parquet_files,
    make_df,
    make_indicators,
    make_lines,
    priced,
    values,
)

STAGES = ["ingest", "store_purchasing_power", "publish", "load", "rank"]


@pytest.fixture
def indicators(spark):
    return make_indicators(
        spark, *[(f"{code}042", 20000.0) for code in ("01", "75", "91", "92")]
    )


def sale_in_department(code, price_m2=4000, **overrides):
    return priced(price_m2, code_departement=code, **overrides)


def test_ingest_skips_malformed_departments_without_valid_sales(spark, store):
    invalid_sales = [sale_in_department(f"stray text {n}", 1) for n in range(5)]
    lines = make_lines(
        spark,
        *invalid_sales,
        sale_in_department("unusual but sold"),
        sale_in_department("2A", 1),
    )
    assert ingest(lines, store).departments == ["2A", "unusual but sold"]


def test_reconcile_distinguishes_rounding_errors_from_changes(spark, store, tmp_path):
    lake = Store(spark, str(tmp_path / "lake"))
    means_by_store = {
        store: [("01", 1000.0), ("02", 1000.0), ("02", None), ("03", 5.0)],
        lake: [("01", 1000.0000001), ("02", 1000.00001), ("02", None), ("04", 5.0)],
    }
    for target_store, means in means_by_store.items():
        rows = [{"departement": code, "prix_m2_moyen": mean} for code, mean in means]
        target_store.prices.replace(make_df(spark, rows, schemas.PRICES))
    report_cols = (
        "departement",
        "n_working",
        "n_lake",
        "n_unpublished",
        "n_outdated",
        "status",
    )
    assert values(reconcile(store, lake), *report_cols) == [
        ("01", 1, 1, 0, 0, "current"),
        ("02", 2, 2, 1, 1, "stale"),
        ("03", 1, 0, 1, 0, "missing"),
        ("04", 0, 1, 0, 1, "orphaned"),
    ]


def test_quarantine_preserves_raw_columns(spark, store):
    lines = make_lines(spark, {}, {"valeur_fonciere": "9100F"})
    rejected_df = quarantine(lines, store)
    assert rejected_df.columns == [*lines.columns, "departement", "reason"]
    assert values(rejected_df, "valeur_fonciere", "reason") == [("9100F", "bad_value")]


def test_backfill_overwrites_only_selected_year_partitions(spark, store, indicators):
    rankings = YearlyRankings(store)
    years = [2023, 2024, 2025]
    rankings.backfill(
        make_lines(spark, *[{"annee": y} for y in years]), indicators, min_sales=1
    )
    files_before = list_parquet_files(f"{rankings.mart.path}/annee=2023")

    revised = [
        priced(1000, annee=2023),
        priced(2000, annee=2024),
        priced(1, annee=2025),
    ]
    rankings.backfill(
        make_lines(spark, *revised), indicators, years=[2024, 2025], min_sales=1
    )
    for dataset in (rankings.prices, rankings.purchasing_power, rankings.mart):
        assert values(dataset.read(), "annee", "prix_m2_median") == [
            (2023, 4000),
            (2024, 2000),
        ]
    assert list_parquet_files(f"{rankings.mart.path}/annee=2023") == files_before


def test_merging_late_lines_inserts_deletes_or_keeps_sales(spark, store):
    ledger = SalesLedger(store)
    initial_rows = [
        priced(1000, **CELLAR),
        priced(2000, **SHOP),
        sale_in_department("75"),
        priced(3000),
    ]
    ledger.load(make_lines(spark, *initial_rows))
    late_lines = make_lines(
        spark,
        priced(1000, commune="LATER NAME"),
        priced(3000),
        priced(2000),
        sale_in_department("75", **SECOND_FLAT),
    )
    assert values(ledger.merge(late_lines), "outcome", "src_order", "prix_m2") == [
        ("deleted", 3, 4000),
        ("inserted", 1, 1000),
        ("kept", 4, 3000),
    ]
    assert values(store.clean_sales.read(), "prix_m2") == [1000, 3000]
    prices = values(
        store.prices.read(), "code_commune", "commune", "nb_ventes", "prix_m2_median"
    )
    assert prices == [("91042", "BOISCLAIR", 2, 2000)]

    files_before = (
        store.clean_sales.read().inputFiles(),
        store.prices.read().inputFiles(),
    )
    assert values(ledger.merge(late_lines), "outcome") == ["kept", "kept"]
    assert (
        store.clean_sales.read().inputFiles(),
        store.prices.read().inputFiles(),
    ) == files_before


def test_repeated_merge_of_full_feed_rewrites_no_files(spark, store, sample_dir):
    ledger = SalesLedger(store)
    feed = read_table(spark, sample_dir, "mutation_feed")
    ledger.load(read_table(spark, sample_dir, "mutation_lines"))
    ledger.merge(feed)
    files_before = list_parquet_files(store.root)
    assert set(values(ledger.merge(feed), "outcome")) == {"kept"}
    assert list_parquet_files(store.root) == files_before


def test_batch_prunes_department_partitions_and_recovers_from_crash(
    spark, store, monkeypatch
):
    ledger = SalesLedger(store)
    ledger.load(
        make_lines(
            spark, priced(1000), priced(2000, annee=2024), sale_in_department("75")
        )
    )
    # Corrupt the other department's partition so that any read of it fails.
    for path in list_parquet_files(store.root):
        if "departement=75" in str(path):
            path.write_text("no Parquet")
    late_lines = make_lines(spark, priced(6000))
    original_amend = MergeOnReadDataset.amend

    def crash_on_prices(dataset, *args, **kwargs):
        if dataset.path == store.prices.path:
            raise RuntimeError("made-up crash")
        original_amend(dataset, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MergeOnReadDataset, "amend", crash_on_prices)
        ledger.record(late_lines)
    ledger.record(late_lines)
    assert values(store.prices.read([("91",)]), "nb_ventes", "prix_m2_median") == [
        (3, 2000)
    ]


def test_late_lines_apply_on_top_of_reingested_data(spark, store):
    ledger = SalesLedger(store)
    ledger.load(make_lines(spark, priced(1000)))
    ledger.record(make_lines(spark, priced(2000)))
    ingest(make_lines(spark, priced(5000)), store)
    ledger.record(make_lines(spark, priced(7000)))
    assert values(store.clean_sales.read(), "prix_m2") == [5000, 7000]
    assert values(store.prices.read(), "nb_ventes", "prix_m2_median") == [(2, 6000)]


def test_merge_requires_initial_load(spark, store):
    with pytest.raises(FileNotFoundError, match="load them first"):
        SalesLedger(store).merge(make_lines(spark, {}))


def test_income_upsert_deletes_no_rows_and_is_idempotent(spark, store):
    dimension = IncomeDimension(store)
    dimension.load(make_indicators(spark, ("1", 10.0), ("2", None), ("3", 30.0)))
    updates = make_indicators(
        spark, ("1", None), ("2", None), ("4", 40.0), (None, 50.0)
    )
    assert values(
        dimension.upsert(updates), "outcome", "previous_revenu", "revenu_median"
    ) == [
        ("inserted", None, 40),
        ("retained", 30, 30),
        ("unchanged", None, None),
        ("updated", 10, None),
    ]
    assert values(dimension.upsert(updates), "outcome") == [
        "retained",
        *["unchanged"] * 3,
    ]
    assert dimension.read().count() == 4
