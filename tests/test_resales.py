from arpent.reports.resales import (
    comparable_sales_estimate,
    parcel_linked_sales,
    repeat_sale_pairs,
)
from tests.support import LAND, make_lines, priced, values


def test_same_day_sales_are_paired_by_src_order_regardless_of_gaps(spark):
    line_numbers = [-(2**40), -1, 0, 5, 2**40]
    same_day = [
        priced(1000 + n, src_order=line, parcelle="A")
        for n, line in enumerate(line_numbers)
    ]
    earlier = priced(900, src_order=7, parcelle="A", date_mutation="02/06/2025")
    other_lot = priced(800, src_order=8, parcelle="A", no_lot="2")
    pairs = repeat_sale_pairs(make_lines(spark, *same_day, earlier, other_lot))
    assert values(pairs, "src_order", "previous_src_order", "days_held") == list(
        zip(line_numbers, [7, *line_numbers], [10, 0, 0, 0, 0])
    )


def test_comparables_are_five_latest_sales_in_preceding_365_days(spark):
    lines = make_lines(
        spark,
        priced(9000, date_mutation="11/06/2023"),
        *[priced(1000 * n, date_mutation="11/06/2024") for n in range(1, 7)],
        priced(7000, date_mutation="11/06/2025"),
        priced(8000, date_mutation="11/06/2025", voie=None),
    )
    estimates = comparable_sales_estimate(lines)
    assert estimates.count() == 9
    with_comparables = estimates.filter("n_comparables > 0")
    assert values(
        with_comparables, "src_order", "n_comparables", "estimated_value"
    ) == [(8, 5, 4000 * 50)]


def test_multi_parcel_sale_links_parcels_into_one_site(spark):
    lines = make_lines(
        spark,
        priced(1000, parcelle="B"),
        priced(2000, parcelle="A"),
        priced(3000, parcelle="A", **LAND),
        priced(3000, parcelle="B", **LAND),
        priced(4000, parcelle="A", code_commune_dvf="43"),
        priced(5000, parcelle="A", code_commune_dvf=None),
    )
    assert values(
        parcel_linked_sales(lines), "first_line", "site_id", "n_sales", "n_parcels"
    ) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (5, 5, 1, 1),
        (6, 6, 1, 0),
    ]
