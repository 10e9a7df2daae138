"""Query tests on small synthetic datasets, with expected results calculated by hand."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from arpent.queries.catalog import discover_queries
from arpent.schemas import TRANSACTION_HEADERS
from tests import awkward
from tests.support import CELLAR, FLAT, LAND, SHOP, indicator_text, priced, values

A, M = "Appartement", "Maison"
HOUSE = {"type_local": M, "date_mutation": "13/06/2025"}


class Example(NamedTuple):
    tables: dict
    columns: str
    expected: list


def with_row_numbers(rows, column="src_order"):
    return [{column: n, **row} for n, row in enumerate(rows, 1)]


def lines(*changes, table="mutation_lines"):
    return {table: with_row_numbers({**FLAT, **change} for change in changes)}


def sold(price_m2, number=42, **changes):
    return priced(price_m2, code_commune_dvf=number and str(number), **changes)


def make_market_sales(count, price_m2, number=42, **changes):
    return [
        sold(price_m2, number, no_disposition=str(n), **changes) for n in range(count)
    ]


def indicators(*rows):
    """Build the indicators table from ``(id, income[, level])`` rows; level defaults to Commune."""
    records = (
        {"niveau": "Commune"} | dict(zip(("id", "revenu", "niveau"), row))
        for row in rows
    )
    return {"territory_indicators": with_row_numbers(records)}


def table(name, columns, *rows):
    return {name: with_row_numbers(dict(zip(columns.split(), row)) for row in rows)}


def make_indicator_file(text):
    rows = ({"raw_line": line} for line in text.splitlines())
    return {"indicator_file_lines": with_row_numbers(rows, "line_no")}


def make_mergers(*rows):
    mergers = [
        (f"910{old}", f"910{new}", dt.date(year, 1, 1)) for old, new, year in rows
    ]
    return table("commune_mergers", "code_avant code_apres date_effet", *mergers)


def make_land_line(value, parcel, area, use="T"):
    parcel_fields = {"parcelle": parcel, "surface_terrain": area, "nature_culture": use}
    return LAND | {"valeur_fonciere": value} | parcel_fields


def make_feed_line(price_m2, delay_days):
    sold_at = dt.datetime(2025, 6, 12, 23, tzinfo=dt.UTC)
    return sold(price_m2, published_at=sold_at + dt.timedelta(delay_days))


OUTBUILDING_NFD = "De\u0301pendance"
PARIS = {"code_departement": "75"}
UNIFORM_INCOMES_20K = indicators(*[(f"910{n}", 20000.0) for n in range(42, 47)])

EXAMPLES = {
    "price_summary": Example(
        lines(
            sold(1000), sold(2000), sold(3000, None), sold(10000), sold(4000, **HOUSE)
        ),
        "type_local nb_ventes prix_m2_moyen prix_m2_stddev prix_m2_min prix_m2_q1 prix_m2_median "
        "prix_m2_q3 prix_m2_max",
        [
            (A, 4, 4000, 4082.482905, 1000, 1750, 2500, 4750, 10000),
            (M, 1, 4000, None, 4000, 4000, 4000, 4000, 4000),
        ],
    ),
    "top_expensive_communes": Example(
        lines(
            *[
                sale
                for n in range(11, 32)
                for sale in make_market_sales(20, 100 * n, n)
            ],
            *make_market_sales(20, 3100, 31, **HOUSE),
            *make_market_sales(19, 9000, 99),
        ),
        "place code_commune type_local prix_m2_median",
        [(1, "91031", A, 3100), (2, "91031", M, 3100)]
        + [(33 - n, f"910{n}", A, 100 * n) for n in range(30, 12, -1)],
    ),
    "geo_level_counts": Example(
        indicators(
            *[
                (None, None, level)
                for level in ("commune", "EPCI", None, *["Commune"] * 2)
            ]
        ),
        "place niveau n_rows",
        [(1, "Commune", 2), (2, "EPCI", 1), (3, "commune", 1)],
    ),
    "indicator_file_profile": Example(
        make_indicator_file('\ufeffID;"a;""b""";ID\n1;2;3\n \t\n1;2;3\nshort'),
        "column_no column_name n_rows n_columns",
        [(1, "ID", 3, 3), (2, 'a;"b"', 3, 3), (3, "ID", 3, 3)],
    ),
    "preview_commune_incomes": Example(
        indicators(
            *[("1053", None), (None, 1.0), ("91", 1.0, "EPCI")],
            *[("91042", 22.0 - n) for n in range(22)],
        )
        | table(
            "commune_geography", "code_departement", ["01"], ["10"], ["91"], ["91"]
        ),
        "departement place id revenu n_communes",
        [("10", 1, "1053", None, 1)]
        + [("91", n, "91042", 23 - n, 22) for n in range(1, 21)],
    ),
    "check_not_null": Example(
        lines(
            {"voie": ""},
            {"voie": None},
            {"voie": None, "commune": "NaN"},
            {"annee": 2024},
        ),
        "annee passed column_name n_rows n_null first_src_order",
        [
            (2024, True, name, 1, 0, None)
            for name in sorted(TRANSACTION_HEADERS.values())
        ]
        + [(2025, False, "voie", 3, 2, 2)]
        + [
            (2025, True, name, 3, 0, None)
            for name in sorted(TRANSACTION_HEADERS.values())[:-1]
        ],
    ),
    "check_accepted_values": Example(
        lines(
            CELLAR,
            LAND,
            {"type_local": OUTBUILDING_NFD},
            *[{"nature_mutation": "Vente "}] * 2,
        ),
        "column_name found_value n_rows",
        [("nature_mutation", "Vente ", 2), ("type_local", OUTBUILDING_NFD, 1)],
    ),
    # 300 payments of 583.33 at 3.5% repay 116,521.35; after deposit and fees, budget is 119,509.07.
    "borrowing_capacity": Example(
        lines(sold(2000), sold(3000), sold(1000, 99)) | UNIFORM_INCOMES_20K,
        "code_commune nb_ventes budget share_within_budget financed_surface_m2",
        [("91042", 2, 119509.07, 0.5, 47.80363)],
    ),
    "land_prices": Example(
        lines(
            *[make_land_line("30000", "a", "1000")] * 2,
            make_land_line("30000", "b", "500", use="S"),
            *[make_land_line("7000", "c", "100"), make_land_line("7000", "d", None)],
            *[make_land_line("200000", "e", "100"), {"surface_terrain": "100"}],
        ),
        "nature_culture nb_ventes total_area prix_m2_median",
        [("T", 1, 1500, 20)],
    ),
    "publication_delays": Example(
        lines(
            make_feed_line(1000, 30),
            make_feed_line(1000, 10),
            make_feed_line(2000, 20),
            table="mutation_feed",
        ),
        "n_sales n_piecemeal median_days_to_first median_days_to_last p95_days_to_last",
        [(2, 1, 15, 25, 29.5)],
    ),
    "refresh_incomes": Example(
        lines(sold(4000), sold(10000, 101, **PARIS))
        | indicators(("91042", 20000.0), ("75101", 50000.0), ("75056", 30000.0))
        | make_indicator_file(indicator_text(("75056", 40000), ("75056", 1))),
        "code_commune code_commune_insee revenu_median surface_achetable_m2 previous_surface_m2",
        [("75101", "75056", 40000, 4, 5), ("91042", "91042", None, None, 5)],
    ),
    "release_diff": Example(
        lines(sold(1000), sold(2000), sold(3000), sold(4000, **PARIS))
        | lines(
            sold(1000, voie="RENAMED"),
            sold(2000, surface_reelle_bati="40"),
            sold(3500),
            table="reissued_lines",
        ),
        "outcome old_src_order new_src_order old_prix_m2 new_prix_m2",
        [
            ("added", None, 3, None, 3500),
            ("changed", 2, 2, 2000, 2500),
            ("removed", 3, None, 3000, None),
        ],
    ),
    "block_sale_prices": Example(
        lines(
            *[CELLAR, {}, {}, {"surface_reelle_bati": "30"}],
            *[sold(1000), sold(1500, **HOUSE), sold(1)],
            *[sold(2000), sold(2000, surface_reelle_bati=None)],
            *[sold(3000), sold(3000, surface_reelle_bati="30"), sold(3000, **SHOP)],
        ),
        "first_line n_dwellings total_surface prix_m2 single_median price_ratio",
        [(1, 2, 80, 2500, 1250, 2)],
    ),
    "collapsed_twin_dwellings": Example(
        lines(
            *[{"no_lot": lot} for lot in ("1", "01", "01", None)],
            CELLAR | {"no_lot": "3"},
            *[sold(1000, no_lot="1")] * 2,
            *[sold(2000, no_lot=lot, **HOUSE) for lot in "12"],
        ),
        "src_order n_lots prix_m2 prix_m2_per_lot",
        [(1, 2, 4000, 2000)],
    ),
    "commune_name_conflicts": Example(
        lines(
            *[
                sold(1, code, commune=name)
                for code, name in zip((42, 42, 43, 44), "AAAB")
            ],
            sold(1, 42, commune="a", nature_mutation="Echange"),
            *[sold(1, 44, commune=None), sold(1, None, commune="B")],
        ),
        "code_commune commune n_lines n_names n_codes",
        [("91042", "A", 2, 2, 2), ("91042", "a", 1, 2, 1), ("91043", "A", 1, 1, 2)],
    ),
    "split_sale_suspects": Example(
        lines(
            *[sold(4000), sold(4000, "042"), sold(4000, 43, **SHOP)],
            *[sold(1000), sold(1000, "042")],
            *[sold(2000, code, no_disposition=None) for code in (42, 43)],
        ),
        "valeur n_communes first_code_commune n_sales n_clean",
        [(200000, 2, "91042", 3, 2)],
    ),
    "line_price_bias": Example(
        lines(
            sold(3000), {}, {"surface_reelle_bati": "25"}, HOUSE, HOUSE | SHOP, sold(1)
        ),
        "type_local n_lines line_mean line_median nb_ventes prix_m2_moyen mean_ratio",
        [(A, 3, 5000, 4000, 1, 3000, 1.666667), (M, 1, 4000, 4000, 0, None, None)],
    ),
    "price_band_impact": Example(
        lines(
            *map(sold, [499, 500, 15000, 15001, 20000]),
            sold(100, **HOUSE),
            sold(1, None),
        ),
        "type_local n_below n_within n_above median_all median_within",
        [(A, 1, 2, 2, 15000, 7750), (M, 1, 0, 0, 100, None)],
    ),
    "local_price_outliers": Example(
        lines(
            *[*make_market_sales(18, 4000), sold(3999), sold(4001)],
            *[
                *make_market_sales(9, 1000, 43),
                *make_market_sales(9, 2000, 43),
                sold(3500, 43),
                sold(3501, 43),
            ],
            *[*make_market_sales(18, 4000, 44), sold(9000, 44)],
        ),
        "code_commune prix_m2 low_fence high_fence side",
        [
            ("91042", 3999, 4000, 4000, "low"),
            ("91042", 4001, 4000, 4000, "high"),
            ("91043", 3501, -500, 3500, "high"),
        ],
    ),
    # The 1,000,000 outlier masks the 8,000 outlier, which is only removed in the second iteration.
    "iterative_outlier_trim": Example(
        lines(
            *make_market_sales(20, 4000),
            sold(8000),
            sold(1_000_000),
            sold(100, **HOUSE),
        ),
        "type_local n_start n_kept n_rounds prix_m2_min prix_m2_median prix_m2_max",
        [(A, 22, 20, 2, 4000, 4000, 4000), (M, 1, 1, 0, 100, 100, 100)],
    ),
    "market_volume_by_nature": Example(
        lines(
            *[{}, {"valeur_fonciere": "200000"}, {"valeur_fonciere": "9100F"}],
            *[sold(0, nature_mutation=None), {"code_departement": " "}],
        ),
        "nature_mutation n_lines n_transactions n_priced total_value",
        [("Vente", 3, 2, 1, 200000), (None, 1, 1, 0, 0)],
    ),
    "monthly_price_trend": Example(
        lines(
            sold(1000, date_mutation="30/06/2024"),
            *[sold(price, date_mutation="01/07/2024") for price in (2000, 3000)],
            *[sold(1500), sold(9000, date_mutation="2025-06-12")],
        ),
        "string(month_start) nb_ventes prix_m2_median nb_ventes_12m median_12m year_ratio",
        [
            ("2024-06-01", 1, 1000, 1, 1000, None),
            ("2024-07-01", 2, 2500, 3, 2000, None),
            ("2025-06-01", 1, 1500, 3, 2000, 1.5),
        ],
    ),
    "min_sales_sensitivity": Example(
        lines(
            *make_market_sales(5, 4000), sold(1000, 43), *make_market_sales(4, 2000, 99)
        )
        | UNIFORM_INCOMES_20K,
        "min_ventes n_ranked sales_share median_surface_m2 best_surface_m2 best_code_commune",
        [(1, 2, 0.6, 12.5, 20, "91043"), (5, 1, 0.5, 5, 5, "91042")]
        + [(n, 0, 0, None, None, None) for n in (10, 20, 30, 50, 100)],
    ),
    "unmatched_communes": Example(
        lines(HOUSE, *[sold(1000, code) for code in range(42, 47)])
        | indicators(
            ("91042", None),
            ("91043", 1.0, None),
            ("91043", 1.0, "EPCI"),
            ("91046", 1.0),
        )
        | make_mergers((43, 46, 2020), (44, 46, 2020), (44, 46, 2020), (45, 45, 2020)),
        "code_commune nb_ventes reason",
        [
            ("91042", 2, "income_missing"),
            ("91043", 1, "other_level"),
            ("91044", 1, "merged"),
            ("91045", 1, "unknown"),
        ],
    ),
    "territory_affordability": Example(
        lines(sold(1000), sold(2000), sold(6000, 43), sold(9000, 99))
        | table(
            "commune_geography",
            "code_commune code_epci code_departement code_region",
            ("91042", "200", "91", "11"),
            ("91043", None, "91", "11"),
        )
        | indicators(
            ("0200", 30000.0, "EPCI"),
            ("91", None, "Département"),
            ("91", 10000.0, "Département"),
            ("11", 5.0),
        ),
        "niveau code nb_ventes prix_m2_median revenu_median surface_achetable_m2",
        [
            ("Département", "91", 3, 2000, None, None),
            ("EPCI", "200", 2, 1500, 30000, 20),
            ("Région", "11", 3, 2000, None, None),
        ],
    ),
    "whole_city_ranking": Example(
        lines(
            *[
                *make_market_sales(10, 8000, 101, **PARIS),
                *make_market_sales(10, 12000, 102, **PARIS),
            ],
            *[
                *make_market_sales(20, 4000),
                *make_market_sales(20, 5000, 43),
                *make_market_sales(19, 1000, 44),
            ],
        )
        | indicators(
            ("75056", 5e4), ("75101", 9.0), *[(f"910{n}", 2e4) for n in (42, 43, 44)]
        ),
        "parent_code nb_ventes prix_m2_median surface_achetable_m2 rang",
        [
            ("75056", 20, 10000, 5, 1),
            ("91042", 20, 4000, 5, 1),
            ("91043", 20, 5000, 4, 3),
        ],
    ),
    "merged_commune_affordability": Example(
        lines(sold(1000, 41), sold(2000, 42), sold(6000, 43), sold(4000, 50))
        | make_mergers(
            *[(41, 42, 2020), (41, 49, 2010), (42, 44, 2015), (42, 43, 2015)],
            *[(50, 51, 2020), (51, 50, 2021)],
        )
        | UNIFORM_INCOMES_20K,
        "current_code n_codes nb_ventes prix_m2_median surface_achetable_m2",
        [("91043", 3, 3, 2000, 10), ("91050", 1, 1, 4000, None)],
    ),
    "same_year_affordability": Example(
        lines(*[{"annee": year} for year in (2023, 2024, 2025)])
        | table(
            "income_editions",
            "id annee revenu",
            *[
                ("91042", *row)
                for row in ((2024, 2e4), (2025, None), (2025, 9.0), (2026, 5.0))
            ],
        ),
        "annee income_year revenu_median surface_achetable_m2",
        [(2023, None, None, None), (2024, 2024, 20000, 5), (2025, 2024, 20000, 5)],
    ),
    "affordability_by_rooms": Example(
        lines(
            *[
                sold(price, nombre_pieces_principales=rooms)
                for price, rooms in (
                    (2000, "7"),
                    (4000, "5"),
                    (1000, None),
                    (3000, "0"),
                )
            ]
        )
        | UNIFORM_INCOMES_20K,
        "room_class nb_ventes median_value prix_m2_median years_of_income",
        [(0, 2, 100000, 2000, 5), (5, 2, 150000, 3000, 7.5)],
    ),
    "affordability_by_income_decile": Example(
        lines(
            *[sale for n in (1, 2, 3, 4) for sale in make_market_sales(20, 1000 * n, n)]
        )
        | indicators(("91001", 1e4), ("91002", 1e4), ("91003", 3e4), ("91004", 6e4)),
        "decile n_markets nb_ventes max_revenu median_prix_m2 median_surface_m2",
        [
            (1, 2, 40, 10000, 1500, 7.5),
            (6, 1, 20, 30000, 3000, 10),
            (8, 1, 20, 60000, 4000, 15),
        ],
    ),
    # Prices quadruple when incomes double, so the elasticity is 2.
    "income_price_correlation": Example(
        lines(
            *[
                *make_market_sales(20, 500, 1),
                *make_market_sales(20, 2000, 2),
                *make_market_sales(20, 8000, 3),
            ],
            *make_market_sales(20, 2000, **PARIS),
        )
        | indicators(("91001", 1e4), ("91002", 2e4), ("91003", 4e4), ("75042", 2e4)),
        "departement n_markets correlation elasticity",
        [("75", 1, None, None), ("91", 3, 1, 2), (None, 4, 1, 2)],
    ),
    "yearly_rank_movers": Example(
        lines(
            *[
                sale
                for year, prices in {
                    2022: {42: 1000},
                    2024: {42: 1000, 43: 2000, 44: 4000, 46: 8000},
                    2025: {42: 3000, 43: 2000, 45: 5000, 46: 8000},
                }.items()
                for code, price in prices.items()
                for sale in make_market_sales(20, price, code, annee=year)
            ]
        )
        | UNIFORM_INCOMES_20K,
        "annee code_commune rang previous_rang movement price_ratio",
        [
            (2025, "91042", 2, 1, "down", 3),
            (2025, "91043", 1, 2, "up", 1),
            (2025, "91044", None, 3, "left", None),
            (2025, "91045", 3, None, "entered", None),
            (2025, "91046", 4, 4, "same", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected examples concurrently and return their futures, keyed by query name."""

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        result_df = discover_queries()[name].run(
            spark, awkward.write_tables(data_dir, tables)
        )
        return values(result_df, *columns.split())

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in (item.callspec.params["name"] for item in selected_items)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    expected = list(map(pytest.approx, EXAMPLES[name].expected))
    assert results[name].result() == expected
