import math

import pytest

from arpent import schemas
from arpent.operators.incomes import commune_incomes, purchasing_power
from arpent.operators.ranking import rank_markets
from arpent.reports.affordability import top_affordable_communes
from tests.support import make_df, make_indicators, values

DEFAULT_MARKET = {
    "departement": "91",
    "type_local": "Appartement",
    "nb_ventes": 20,
    "prix_m2_median": 3000.0,
    "revenu_median": 21000.0,
    "surface_achetable_m2": 7.0,
}


def make_markets(spark, *overrides, schema=schemas.PURCHASING_POWER):
    records = [
        {**DEFAULT_MARKET, "code_commune": f"c{n}", **override}
        for n, override in enumerate(overrides)
    ]
    return make_df(spark, records, schema)


def test_incomes_keep_first_row_per_padded_code_even_if_income_is_null(spark):
    rows = [("1053", None), ("01053", 2.0), ("2", math.inf), (None, 3.0), (None, 4.0)]
    incomes = commune_incomes(make_indicators(spark, *rows))
    assert values(incomes, "code_commune_insee", "revenu_median") == [
        ("00002", None),
        ("01053", None),
        (None, 3.0),
    ]


@pytest.mark.parametrize(
    ("incomes", "expected"),
    [
        pytest.param([("75108", 6e3), ("75056", 9e3)], ("75108", 2), id="own income"),
        pytest.param([("75056", 9e3)], ("75056", 3), id="income of the city"),
        pytest.param([("75108", None), ("75056", 9e3)], ("75108", None), id="withheld"),
        pytest.param([(None, 9e3)], ("75056", None), id="neither is listed"),
    ],
)
def test_district_falls_back_to_city_income_only_when_unmatched(
    spark, incomes, expected
):
    prices = make_markets(spark, {"code_commune": "75108"}, schema=schemas.PRICES)
    result = purchasing_power(prices, commune_incomes(make_indicators(spark, *incomes)))
    assert values(result, "code_commune_insee", "surface_achetable_m2") == [expected]


def test_ties_share_a_rank_and_ineligible_rows_are_excluded(spark):
    markets = make_markets(
        spark,
        {"surface_achetable_m2": 9.0},
        {"surface_achetable_m2": 9.0, "departement": "75"},
        {},
        {"type_local": "Maison"},
        {"surface_achetable_m2": 99.0, "nb_ventes": 19},
        {"revenu_median": None},
    )
    rank_columns = "rang_surface_achetable_idf", "rang_surface_achetable_departement"
    expected = [("c0", 1, 1), ("c1", 1, 1), ("c2", 3, 2), ("c3", 1, 1)]
    assert values(rank_markets(markets), "code_commune", *rank_columns) == expected
    assert rank_markets(markets, min_sales=19).count() == 5


def test_top_affordable_communes_breaks_ties_by_code_and_sorts_nulls_last(spark):
    null_surface = {"surface_achetable_m2": None}
    markets = make_markets(
        spark, null_surface, {}, {}, {"surface_achetable_m2": 8.0}, null_surface
    )
    top = top_affordable_communes(markets, limit=4)
    assert values(top, "place", "code_commune") == [
        (1, "c3"),
        (2, "c1"),
        (3, "c2"),
        (4, "c0"),
    ]
