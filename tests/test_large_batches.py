"""Tests for batches and change logs with too many keys to broadcast."""

import re

import pytest

from arpent import scratch
from arpent.operators import membership
from arpent.plans import merge
from arpent.scratch import materialize
from tests.support import (
    FLAT,
    SECOND_FLAT,
    executed_plan,
    make_lines,
    priced,
    session_settings,
    count_shuffled_rows,
    values,
)
from tests.test_scaling import NO_AUTOMATIC_BROADCAST


@pytest.fixture(autouse=True)
def nothing_counts_as_small(monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def ledger(spark, store):
    """Return a single-market ledger with one sale at each price per m2 from 1,000 to 2,999."""
    columns = {name: repr(value) for name, value in FLAT.items()}
    columns |= {"src_order": "id", "valeur_fonciere": "string(50 * id)"}
    lines = spark.range(1000, 3000).selectExpr(
        *[f"{v} AS {name}" for name, v in columns.items()]
    )
    ledger = merge.SalesLedger(store)
    ledger.load(lines)
    return ledger


@pytest.mark.parametrize("words", [1, 2**20])
def test_key_set_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    df = spark.range(900).selectExpr(
        "id", "nullif(id div 30, 0) a", "nullif(id % 30, 0) b"
    )
    selected_df = df.filter("id % 7 = 0")
    keys = membership.KeySet(selected_df.union(selected_df), ["a", "b"])
    assert values(keys.matching(df), "id") == list(range(0, 900, 7))
    assert values(keys.others(df), "id") == [n for n in range(900) if n % 7]


def test_record_does_not_broadcast_sale_keys(spark, ledger, monkeypatch):
    plans = []

    def materialize_spy(df, *args):
        plans.append(executed_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(merge, "materialize", materialize_spy)
    ledger.record(
        make_lines(spark, priced(1000, **SECOND_FLAT), priced(3000), priced(3001))
    )
    ledger.record(
        make_lines(spark, priced(1001, **SECOND_FLAT), priced(3001, **SECOND_FLAT))
    )
    assert values(ledger.prices.read(), "nb_ventes", "prix_m2_median") == [(1999, 2001)]
    assert values(ledger.sales.read(), "prix_m2") == list(range(1002, 3001))
    assert not re.search("BroadcastHashJoin .*valeur", "".join(plans))


def test_batch_shuffles_only_potentially_affected_summaries(spark, ledger, monkeypatch):
    shuffled_row_counts = []

    def materialize_spy(df, *args):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, *args)

    monkeypatch.setattr(merge, "materialize", materialize_spy)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        ledger.record(make_lines(spark, priced(1000, **SECOND_FLAT), priced(3000)))
        assert 0 < sum(shuffled_row_counts) < 200
        assert 0 < count_shuffled_rows(ledger.sales.read()) < 200
    assert values(ledger.sales.read(), "prix_m2") == list(range(1001, 3001))


def test_merge_shuffles_only_potentially_affected_sales(spark, ledger):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        merged_df = ledger.merge(
            make_lines(spark, priced(1000, **SECOND_FLAT), priced(3000))
        )
        assert 0 < count_shuffled_rows(merged_df) < 200
    unchanged = [(price, "kept") for price in range(1001, 3000)]
    assert values(merged_df, "prix_m2", "outcome") == [
        (1000, "deleted"),
        *unchanged,
        (3000, "inserted"),
    ]
    assert values(ledger.sales.base.read(), "prix_m2") == list(range(1001, 3001))
