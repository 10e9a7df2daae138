"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest

from arpent import scratch
from arpent.operators.cleaning import clean_sales, get_rejected_lines
from arpent.operators.lines import select_lines
from arpent.queries import estimates, inputs
from arpent.reports.resales import comparable_sales_estimate
from arpent.scratch import materialize_lookup, materialize
from tests.support import FLAT, executed_plan, session_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_lines(spark, n_lines):
    """Build skewed input in which a third of the lines belong to a single multi-flat sale."""
    overrides = {
        "src_order": "id",
        "valeur_fonciere": "string(if(id % 3 = 0, 1, 100000 + id))",
        "no_voie": "string(id)",
    }
    columns = {name: repr(value) for name, value in FLAT.items()} | overrides
    df = spark.range(n_lines, numPartitions=8)
    return materialize(
        df.selectExpr(*[f"{value} AS {name}" for name, value in columns.items()])
    )


def test_cleaning_uses_one_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    lines = select_lines(inputs.lines(spark, sample_dir), years=[2025])
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(clean_sales(lines))
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan
    assert not re.search("Window|Join|Python|parcelle", plan)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "EqualTo(annee,2025)" in pushed_filters
        and "EqualTo(nature_mutation,Vente)" in pushed_filters
    )


def test_hot_sale_key_triggers_aqe_skew_join(spark):
    small_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | small_thresholds):
        rejected = get_rejected_lines(make_skewed_lines(spark, 60_000))
        assert "skew=true" in executed_plan(rejected)
        assert rejected.count() == 20_000


def test_comparables_apply_window_group_limit_before_shuffle(spark):
    plan = executed_plan(comparable_sales_estimate(make_skewed_lines(spark, 300)))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (10**3, False)])
def test_lookup_is_broadcast_only_within_its_size_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", limit)
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        joined = spark.range(10).join(materialize_lookup(spark.range(5000)), "id")
        assert ("BroadcastHashJoin" in executed_plan(joined)) == broadcast


def test_read_applies_partition_pruning(spark, store):
    dataset = store.dataset("numbers", "id bigint, zone string", ["zone"])
    dataset.replace(spark.range(4).selectExpr("id", "string(id) AS zone"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*zone", executed_plan(dataset.read([("1",)]))
    )


def test_bootstrap_resamples_are_exploded_after_last_join(spark, sample_dir):
    plan = executed_plan(estimates.bootstrap_rank_stability(spark, sample_dir))
    explode_match = re.search(r"Generate explode.*\[resample#\d+\]", plan)
    assert not re.search("Join|Broadcast", plan[: explode_match.start()])
