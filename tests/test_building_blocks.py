"""Compare the skew-resistant operators with simple reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arpent.operators import quantiles
from arpent.operators.graph import connected_components, resolve_roots
from arpent.operators.joins import join_null_safe
from arpent.operators.ordering import with_previous_row, with_preceding_row_count
from arpent.operators.quantiles import Quantile, group_with_quantiles, median
from arpent.scratch import materialize
from arpent.sources.tables import create_small_table
from tests.support import assert_same_rows, values


@pytest.mark.parametrize(("max_values", "cells"), [(10**6, 1024), (400, 1024), (3, 4)])
def test_quantiles_are_exact_at_any_refinement_depth(
    spark, monkeypatch, max_values, cells
):
    monkeypatch.setattr(quantiles, "MAX_VALUES", max_values)
    monkeypatch.setattr(quantiles, "CELLS", cells)
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(8, 1) for _ in range(2000)],
        "constant": [7.0] * 300,
        "two far values": [1.0, 1e9] * 100,
        "nearly constant": [1 + n * 2**-52 for n in range(101)] + [-1e300, 1e300],
        "heavy ties": [float(rng.randrange(-2, 3)) for _ in range(500)],
        "single": [5.0],
        None: [float(n) for n in range(64)],
    }
    rows = [
        (key, x, x if x > 2 else None)
        for key, members in groups.items()
        for x in members
    ]
    df = materialize(create_small_table(spark, rows, "key string, x double, y double"))
    probabilities = [0.0, 0.25, 0.5, 0.501, 1.0]
    specs = {f"q{n}": Quantile("x", p) for n, p in enumerate(probabilities)} | {
        "y": median("y")
    }

    result = group_with_quantiles(
        df, ["key"], specs, F.count("*"), F.max("x")
    ).collect()
    assert len(result) == len(groups)
    for key, count, max_x, *actual, median_above_two in result:
        above_two = [x for x in groups[key] if x > 2]
        assert (count, max_x) == (len(groups[key]), max(groups[key]))
        assert actual == pytest.approx(
            np.quantile(groups[key], probabilities), rel=1e-15
        )
        assert median_above_two == (np.median(above_two) if above_two else None)


def test_quantile_refinement_terminates_with_infinite_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES", 2)
    rows = [(1, x) for x in [-math.inf, 1.0, 2.0, 3.0, 4.0, math.inf]]
    df = create_small_table(spark, rows, "key int, x double")
    assert values(group_with_quantiles(df, ["key"], {"m": median("x")}), "m") == [2.5]


@pytest.fixture
def ordered(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.choice([1, 2, 5, None]),
            n,
            rng.randint(1, 4),
        )
        for n in rng.sample(range(1000), 300)
    ]
    return create_small_table(
        spark, rows + [("alone", 1, -1, 1)], "key string, day int, id int, n int"
    )


UNSPLIT_WINDOW = "OVER (PARTITION BY key ORDER BY day NULLS LAST, id)"


def test_preceding_row_count_matches_unsplit_window(ordered):
    actual_df = with_preceding_row_count(ordered, ["key"], ["day"], ["id"], weight="n")
    assert_same_rows(
        actual_df,
        ordered.selectExpr("*", f"sum(n) {UNSPLIT_WINDOW} - n AS rows_before"),
    )


def test_previous_row_matches_unsplit_window(ordered):
    actual_df = with_previous_row(ordered, ["key"], ["day"], ["id"], ["id", "day"])
    expected_df = ordered.selectExpr(
        "*", f"lag(struct(id, day)) {UNSPLIT_WINDOW} AS previous"
    )
    assert_same_rows(actual_df, expected_df)


def test_null_keys_match_in_a_full_join(spark):
    left_df = create_small_table(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_small_table(spark, [(None, 3), ("", 4)], "key string, y int")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert values(joined_df, "key", "x", "y") == [
        ("", None, 4),
        ("a", 2, None),
        (None, 1, 3),
    ]


def test_resolve_roots_follows_chains_and_excludes_cycles(spark):
    chain = [(n, n + 1) for n in range(100)]
    cycles = [(200, 201), (201, 202), (202, 200), (203, 200), (204, 204)]
    roots = resolve_roots(
        create_small_table(spark, chain + cycles, "node int, target int")
    )
    assert dict(roots.collect()) == dict.fromkeys(range(100), 100)


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = (
        list(zip(path, path[1:])) + [(999, n) for n in range(500, 900)] + [(400, 400)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(neighbours[node])

    actual_df = connected_components(
        create_small_table(spark, edges + [(None, 1)], "a int, b int")
    )
    assert values(actual_df, "node", "root") == sorted(
        (n, r) for n, r in roots.items() if n != r
    )
