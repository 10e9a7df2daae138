"""Reports that link sales by dwelling, street or land parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.cleaning import (
    SALE_KEY,
    clean_sales,
    get_clean_sales_with_commune,
)
from arpent.operators.graph import connected_components, replace_by_root
from arpent.operators.joins import join_null_safe
from arpent.operators.lines import sale_lines, with_commune_code, with_sale_date
from arpent.operators.ordering import with_previous_row, with_range_blocks
from arpent.rules import DEFAULT_RULES, CleaningRules
from arpent.scratch import drop_materialized, materialize_lookup, materialize

_DWELLING_KEY = (
    "parcelle",
    "code_commune",
    "no_lot",
    "type_local",
    "surface_reelle_bati",
)
_STREET_KEY = ("code_commune", "voie", "type_local")


def repeat_sale_pairs(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Pair each clean resale with the previous sale of the same dwelling."""
    order_cols = ["sale_date", "src_order"]
    sales = materialize(
        with_sale_date(
            get_clean_sales_with_commune(lines, rules, carry=["parcelle", "no_lot"])
        )
        .filter("parcelle IS NOT NULL AND sale_date IS NOT NULL")
        .selectExpr(*_DWELLING_KEY, *order_cols, "valeur_fonciere")
    )
    blocks = with_range_blocks(sales, [*_DWELLING_KEY, *order_cols])
    drop_materialized(sales)
    paired = with_previous_row(
        blocks, _DWELLING_KEY, ["block"], order_cols, [*order_cols, "valeur_fonciere"]
    )
    return paired.filter("previous IS NOT NULL").selectExpr(
        "src_order",
        "previous.src_order AS previous_src_order",
        "code_commune",
        "type_local",
        "previous.sale_date AS previous_date",
        "sale_date",
        "datediff(sale_date, previous.sale_date) AS days_held",
        "valeur_fonciere / previous.valeur_fonciere AS value_ratio",
    )


def comparable_sales_estimate(
    lines: DataFrame,
    max_comparables: int = 5,
    max_age_days: int = 365,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Value each clean sale at the median price per m2 of the latest prior sales on its street."""
    sales = materialize(
        with_sale_date(clean_sales(lines, rules)).selectExpr(
            *_STREET_KEY,
            "sale_date",
            "src_order",
            "prix_m2",
            "valeur_fonciere",
            "surface_reelle_bati",
        )
    )
    join_keys = [*_STREET_KEY, "sale_date"]
    has_join_keys = " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
    recent_prices = _collect_recent_prices(
        sales.filter(has_join_keys), max_comparables, max_age_days
    )
    middle_pair_sum = (
        "get(prices, (n_comparables - 1) DIV 2) + get(prices, n_comparables DIV 2)"
    )
    return (
        sales.filter(has_join_keys)
        .join(recent_prices, join_keys)
        .unionByName(sales.filter(f"NOT ({has_join_keys})"), allowMissingColumns=True)
        .selectExpr("*", "bigint(coalesce(array_size(prices), 0)) AS n_comparables")
        .selectExpr("*", f"({middle_pair_sum}) / 2 AS comparable_prix_m2")
        .selectExpr(
            "src_order",
            "code_commune",
            "type_local",
            "valeur_fonciere",
            "n_comparables",
            "comparable_prix_m2",
            "comparable_prix_m2 * surface_reelle_bati AS estimated_value",
        )
    )


def _collect_recent_prices(
    sales: DataFrame, limit: int, max_age_days: int
) -> DataFrame:
    """Collect the sorted ``prices`` of the latest sales from earlier days, per street and date.

    Only the last ``limit`` sales of each day can qualify. They are selected map-side, so each
    street's window holds one small row per day regardless of sales volume.
    """
    partition_cols = ", ".join(_STREET_KEY)
    row_number = f"row_number() OVER (PARTITION BY {partition_cols}, sale_date ORDER BY src_order DESC)"
    prior_sales = f"""
        flatten(collect_list(of_day) OVER (
            PARTITION BY {partition_cols} ORDER BY sale_date
            ROWS BETWEEN {limit:d} PRECEDING AND 1 PRECEDING))
    """
    recent_sales = f"filter(earlier, sale -> datediff(sale_date, sale.sale_date) <= {max_age_days:d})"
    return (
        sales.selectExpr("*", f"{row_number} AS place")
        .filter(f"place <= {limit:d}")
        .groupBy(*_STREET_KEY, "sale_date")
        .agg(F.expr("collect_list(struct(sale_date, src_order, prix_m2)) AS of_day"))
        .selectExpr(*_STREET_KEY, "sale_date", f"{prior_sales} AS earlier")
        .selectExpr(
            *_STREET_KEY,
            "sale_date",
            f"sort_array(slice(sort_array({recent_sales}, false), 1, {limit:d}).prix_m2) AS prices",
        )
    )


def parcel_linked_sales(lines: DataFrame) -> DataFrame:
    """Group all sales into sites, the connected components formed by shared land parcels.

    Each sale adds edges from one anchor parcel to its other parcels. The graph's nodes are
    therefore parcels, and single-parcel sales add no edges.
    """
    # The length suffix prevents key collisions, even if either code contains the separator.
    parcel_key = (
        "concat(parcelle, '|', code_commune, '|', length(code_commune)) AS parcel"
    )
    sale_parcels = materialize(
        with_commune_code(
            sale_lines(lines)
            .groupBy(*SALE_KEY, "parcelle")
            .agg(F.expr("min(src_order) AS line"))
        ).selectExpr(*SALE_KEY, "code_commune", "line", parcel_key)
    )
    sales = materialize(
        sale_parcels.groupBy(*SALE_KEY, "code_commune").agg(
            F.expr("min(line) AS first_line"),
            F.expr("count(parcel) AS n_touched"),
            F.expr("coalesce(min(parcel), string(min(line))) AS anchor"),
        )
    )
    edges = join_null_safe(
        sale_parcels, sales.filter("n_touched > 1").drop("code_commune"), SALE_KEY
    )
    roots = connected_components(edges.selectExpr("anchor AS a", "parcel AS b"))

    sales_with_root = materialize(
        replace_by_root(sales.drop(*SALE_KEY), "anchor", roots)
    )
    members = sales_with_root.selectExpr(
        "anchor", "first_line", "n_touched > 0 AS on_land"
    ).unionByName(roots.selectExpr("root AS anchor", "node"), allowMissingColumns=True)
    sites = members.groupBy("anchor").agg(
        F.expr("min(first_line) AS site_id"),
        F.expr("count(first_line) AS n_sales"),
        F.expr("count(node) + int(max(on_land)) AS n_parcels"),
    )
    return sales_with_root.join(materialize_lookup(sites), "anchor").selectExpr(
        "first_line", "code_commune", "site_id", "n_sales", "n_parcels"
    )
