import pytest

from arpent.operators.cleaning import (
    clean_sales,
    validate_sales,
    get_rejected_lines,
    summarise_sales,
)
from arpent.operators.composition import with_mutation_id, sale_composition
from arpent.operators.lines import select_lines
from arpent.operators.prices import commune_prices
from arpent.reports.cleaning import cleaning_funnel
from arpent.rules import CleaningRules
from arpent.sources.tables import read_table
from tests.support import (
    CELLAR,
    LAND,
    SECOND_FLAT,
    SHOP,
    assert_same_rows,
    make_lines,
    priced,
    values,
)

NULL_KEY_FIELDS = {"date_mutation": None, "no_disposition": None, "no_voie": None}


@pytest.mark.parametrize(
    ("lines", "kept"),
    [
        pytest.param([{}], [(1, 4000)], id="one line"),
        pytest.param(
            [{"parcelle": "A"}, {"parcelle": "B"}], [(1, 4000)], id="two parcels"
        ),
        pytest.param([CELLAR, LAND, {}, CELLAR], [(3, 4000)], id="cellars and land"),
        pytest.param(
            [{}, {"valeur_fonciere": "2e5"}], [(1, 4000)], id="two spellings of a value"
        ),
        pytest.param(
            [{}, {"no_disposition": "1"}], [(1, 4000), (2, 4000)], id="two dispositions"
        ),
        pytest.param(
            [{}, {"annee": 2024}], [(1, 4000), (2, 4000)], id="two yearly files"
        ),
        pytest.param(
            [NULL_KEY_FIELDS, NULL_KEY_FIELDS],
            [(1, 4000)],
            id="nulls in the key are equal",
        ),
        pytest.param(
            [priced(500), priced(15000)], [(1, 500), (2, 15000)], id="edges of the band"
        ),
        pytest.param(
            [{}, {**SHOP, "nature_mutation": "Echange"}], [(1, 4000)], id="other nature"
        ),
    ],
)
def test_keeps_valid_sales(spark, lines, kept):
    assert (
        values(clean_sales(make_lines(spark, *lines)), "src_order", "prix_m2") == kept
    )


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        ([{"code_departement": " ", "nature_mutation": None}], "no_department"),
        (
            [{"nature_mutation": nature} for nature in ("Echange", "VENTE", None)],
            "not_a_sale",
        ),
        (
            [{"valeur_fonciere": text} for text in ("0", "-5", "NaN", "12d", None)],
            "bad_value",
        ),
        ([LAND, CELLAR, SHOP], "no_dwelling"),
        ([{}, SECOND_FLAT, SHOP], "several_dwellings"),
        ([{}, {"surface_reelle_bati": None}], "several_dwellings"),
        ([{}, {"voie": None}], "several_dwellings"),
        ([{}, SHOP, CELLAR], "other_premises"),
        ([{}, {"type_local": "maison"}], "other_premises"),
        ([{"surface_reelle_bati": "0"}, CELLAR], "bad_surface"),
        ([{"valeur_fonciere": "24999,99"}], "below_band"),
        ([{"valeur_fonciere": "750000,01"}], "above_band"),
    ],
)
def test_rejects_invalid_sales_with_reason(spark, lines, reason):
    df = make_lines(spark, *lines)
    assert clean_sales(df).isEmpty()
    assert values(get_rejected_lines(df), "reason") == [reason] * len(lines)


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(("Chalet",), "Garage", min_price_m2=10, max_price_m2=100)
    chalet = [priced(20, type_local="Chalet"), priced(20, type_local="Garage")]
    assert values(
        clean_sales(make_lines(spark, *chalet, priced(30)), rules), "prix_m2"
    ) == [20]


def test_select_lines_matches_trimmed_department_codes_exactly(spark):
    lines = make_lines(
        spark,
        {"code_departement": "\t01"},
        {"code_departement": "1"},
        {"code_departement": "01", "annee": 2024},
    )
    assert values(select_lines(lines, ["01"], [2025]), "src_order") == [1]
    assert select_lines(lines, []).isEmpty()


def test_funnel_counts_each_step(spark):
    lines = make_lines(
        spark,
        {},
        CELLAR,
        {"nature_mutation": "Echange"},
        priced(1, **LAND),
        priced(2, surface_reelle_bati=None),
        priced(3),
    )
    funnel = cleaning_funnel(validate_sales(summarise_sales(lines)))
    assert tuple(funnel.first()) == ("91", 6, 5, 4, 3, 2, 1)


def test_sales_are_numbered_in_key_order_with_nulls_last(spark):
    lines = make_lines(
        spark,
        NULL_KEY_FIELDS,
        priced(9000),
        {},
        SECOND_FLAT,
        SHOP,
        CELLAR,
        CELLAR,
        LAND,
    )
    count_cols = "n_lines", "n_dwellings", "n_outbuildings", "n_other"
    assert values(
        with_mutation_id(sale_composition(lines)),
        "mutation_id",
        "first_line",
        *count_cols
    ) == [
        (0, 3, 6, 2, 1, 1),
        (1, 2, 1, 1, 0, 0),
        (2, 1, 1, 1, 0, 0),
    ]


def test_commune_prices_interpolate_median_and_use_first_non_null_name(spark):
    lines = make_lines(
        spark,
        priced(10000, commune=None),
        priced(3000, commune="B"),
        priced(2000, commune="A", code_commune_dvf="042"),
        priced(1000),
        priced(1000, code_commune_dvf=None),
    )
    prices = commune_prices(clean_sales(lines)).collect()
    assert list(map(tuple, prices)) == [
        ("91", "91042", "Appartement", "B", 4, 4000, 2500)
    ]


def test_clean_sales_ignores_duplicates_and_row_order(spark, awkward_dir):
    lines = read_table(spark, awkward_dir, "mutation_lines")
    duplicated_df = lines.union(
        lines.withColumn("src_order", lines.src_order + 10**9)
    ).repartition(5)
    assert_same_rows(clean_sales(duplicated_df), clean_sales(lines))
