"""Compare sketches, samples and confidence intervals with in-memory reference results."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from arpent.queries import estimates
from arpent.queries import statements as sql
from arpent.reports.cleaning import audit_sample
from arpent.sources.tables import read_table
from tests.support import assert_same_rows, make_lines, priced, run_sql, values

MARKET_KEY = ["departement", "code_commune", "type_local"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, statement):
    return run_sql(data_dir, f"SELECT * FROM {statement}").to_pandas()


def sorted_prices(sales, keys):
    return {key: np.sort(group["prix_m2"]) for key, group in sales.groupby(keys)}


def assert_near_quantile(estimate, prices, probability, rank_tolerance):
    n = len(prices)
    min_rank = max(1, math.floor((probability - rank_tolerance) * n))
    max_rank = min(n, math.ceil((probability + rank_tolerance) * n) + 1)
    assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]


def test_approximate_medians_are_within_one_percent_rank_error(spark, data_dir):
    prices = sorted_prices(table(data_dir, sql.CLEANED_SALES), MARKET_KEY)
    result = estimates.approx_purchasing_power(spark, data_dir).toArrow()
    exact_cols = [*MARKET_KEY, "nb_ventes", "revenu_median"]
    assert_same_rows(
        result.select(exact_cols),
        run_sql(data_dir, f"FROM {sql.PURCHASING_POWER_ROWS}").select(exact_cols),
    )
    for row in result.to_pylist():
        assert_near_quantile(
            row["prix_m2_median"], prices[tuple(map(row.get, MARKET_KEY))], 0.5, 0.01
        )


def test_approximate_percentiles_cover_department_and_national_levels(spark, data_dir):
    sales = table(data_dir, sql.PRICED_SALES)
    prices = sorted_prices(sales, ["departement", "type_local"])
    prices |= {
        (None, property_type): group
        for property_type, group in sorted_prices(sales, "type_local").items()
    }
    result = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == 7 * len(prices)
    for department, property_type, pct, count, estimate in result:
        assert count == len(prices[department, property_type])
        assert_near_quantile(
            estimate, prices[department, property_type], pct / 100, 0.002
        )


def test_sample_contains_complete_sales_and_ignores_row_order(spark, data_dir):
    lines = read_table(spark, data_dir, "mutation_lines")
    sample = audit_sample(lines).toArrow()
    sampled_lines = sample.to_pandas()
    population = table(data_dir, sql.SALE_LINES)
    expected_lines = population[
        population["first_line"].isin(sampled_lines["first_line"])
    ]
    assert sorted(sampled_lines["src_order"]) == sorted(expected_lines["src_order"])
    for department, size in (
        population.groupby("departement")["first_line"].nunique().items()
    ):
        department_sample = sampled_lines[sampled_lines["departement"] == department]
        assert department_sample["first_line"].nunique() == min(50, size)
        assert set(department_sample["weight"]) == {size / min(50, size)}
    assert_same_rows(audit_sample(lines.repartition(7)), sample)


def test_sampling_probability_is_independent_of_line_count(spark):
    overrides = [
        priced(price, code_departement=str(department), type_local=label)
        for department in range(400)
        for price, label in [(1000, "long")] * 9 + [(2000, "short")]
    ]
    lines = make_lines(spark, *overrides)
    first_sample, second_sample = (
        set(values(audit_sample(lines, 1, seed), "first_line", "type_local"))
        for seed in (1, 2)
    )
    assert 160 < Counter(label for _, label in first_sample)["short"] < 240
    assert 160 < len(first_sample & second_sample) < 240


def test_confidence_bounds_match_binomial_order_statistics(spark, data_dir):
    prices = sorted_prices(table(data_dir, sql.CLEANED_SALES), MARKET_KEY)
    mart = table(data_dir, sql.MART).set_index(MARKET_KEY)
    result = estimates.median_confidence_intervals(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(mart.index)
    for row in result:
        market_prices, n = prices[row[:3]], row.nb_ventes
        tails = accumulate(math.comb(n, k) for k in range(n))
        rank = sum(tail / 2**n <= 0.025 for tail in tails)
        assert (row.prix_low, row.prix_high) == (
            market_prices[rank - 1],
            market_prices[-rank],
        )
        assert row.prix_low <= row.prix_m2_median <= row.prix_high
        assert row.surface_low == mart["revenu_median"][row[:3]] / row.prix_high


def test_top_decile_probabilities_match_naive_bootstrap(spark, data_dir):
    prices = sorted_prices(table(data_dir, sql.CLEANED_SALES), MARKET_KEY)
    rng = np.random.default_rng(0)
    expected = {}
    for _, markets in (
        table(data_dir, sql.MART).set_index(MARKET_KEY).groupby("type_local")
    ):
        surfaces = np.array(
            [
                income
                / np.median(rng.choice(prices[key], (2000, len(prices[key]))), axis=1)
                for key, income in markets["revenu_median"].items()
            ]
        )
        threshold = np.sort(surfaces, axis=0)[-math.ceil(len(markets) / 10)]
        expected |= dict(zip(markets.index, (surfaces >= threshold).mean(axis=1)))
    result = estimates.bootstrap_rank_stability(spark, data_dir).collect()
    assert {row[:3]: row.top_tenth_chance for row in result} == pytest.approx(
        expected, abs=0.09
    )
