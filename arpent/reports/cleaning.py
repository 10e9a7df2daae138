"""Data quality reports on the impact and known limitations of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.hashing import fingerprint
from arpent.operators import cleaning
from arpent.operators.changes import join_versions
from arpent.operators.cleaning import CLEAN_SALE_KEY, IS_SALE, SALE_KEY
from arpent.operators.joins import join_null_safe
from arpent.operators.lines import (
    filter_ordinary_sales,
    sale_lines,
    type_lines,
    with_commune_code,
    with_department,
)
from arpent.operators.prices import MARKET_KEY, commune_prices
from arpent.operators.quantiles import group_with_quantiles, median
from arpent.rules import DEFAULT_RULES, FLAT, SALE_NATURE, CleaningRules
from arpent.scratch import materialize_lookup, materialize


def cleaning_funnel(validated_summaries: DataFrame) -> DataFrame:
    """Count the records remaining after each cleaning step, per department.

    ``validated_summaries`` must cover all input lines.
    """
    is_priced = "reason IS NULL OR reason IN ('below_band', 'above_band')"
    return (
        validated_summaries.filter("departement IS NOT NULL")
        .groupBy("departement")
        .agg(
            F.expr("sum(n_lines) AS lignes_brutes"),
            F.expr(
                f"sum(if(nature_mutation = '{SALE_NATURE}', n_lines, 0)) AS lignes_ventes"
            ),
            F.expr(f"count_if({IS_SALE}) AS mutations"),
            F.expr(
                f"count_if({is_priced} OR reason = 'bad_surface') AS mutations_logement_unique"
            ),
            F.expr(f"count_if({is_priced}) AS ventes_avant_outliers"),
            F.expr("count_if(reason IS NULL) AS ventes_finales"),
        )
    )


def price_band_impact(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each market's sales below, within and above the price band, and compare medians."""
    price = F.col("prix_m2")
    in_band_price = F.when(price.between(rules.min_price_m2, rules.max_price_m2), price)
    sales = materialize(
        cleaning.get_clean_sales_with_commune(lines, rules.without_band()).select(
            *MARKET_KEY, price
        )
    )
    return group_with_quantiles(
        sales.withColumn("price_within", in_band_price),
        MARKET_KEY,
        {"median_all": median("prix_m2"), "median_within": median("price_within")},
        F.count_if(price < rules.min_price_m2).alias("n_below"),
        F.count("price_within").alias("n_within"),
        F.count_if(price > rules.max_price_m2).alias("n_above"),
    )


def line_price_bias(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Measure each market's price bias from treating every dwelling line as a separate sale.

    That naive approach divides the price of a whole building by the surface area of each flat.
    """
    dwellings = lines.filter(F.col("type_local").isin(*rules.dwelling_types))
    line_prices = with_commune_code(
        type_lines(filter_ordinary_sales(dwellings))
    ).selectExpr(
        *MARKET_KEY,
        "if(valeur > 0 AND surface > 0, try_divide(valeur, surface), NULL) AS price",
    )
    in_band = F.col("price").between(rules.min_price_m2, rules.max_price_m2)
    line_stats = group_with_quantiles(
        materialize(line_prices).filter(in_band).filter("code_commune IS NOT NULL"),
        MARKET_KEY,
        {"line_median": median("price")},
        F.expr("count(*) AS n_lines"),
        F.expr("avg(price) AS line_mean"),
    )
    sale_stats = commune_prices(cleaning.clean_sales(lines, rules)).drop("commune")
    joined = line_stats.join(sale_stats, list(MARKET_KEY), "left").fillna(
        {"nb_ventes": 0}
    )
    return joined.selectExpr("*", "try_divide(line_mean, prix_m2_moyen) AS mean_ratio")


def collapsed_twin_dwellings(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find clean flat sales with multiple lots, likely identical flats deduplicated into one."""
    lots = (
        filter_ordinary_sales(lines)
        .filter(F.col("type_local") == FLAT)
        .filter("no_lot IS NOT NULL")
    )
    multi_lot_sales = (
        type_lines(lots)
        .groupBy(*SALE_KEY)
        .agg(F.expr("count(DISTINCT no_lot) AS n_lots"))
        .filter("n_lots > 1")
        .toDF(*CLEAN_SALE_KEY, "n_lots")
    )
    return join_null_safe(
        cleaning.clean_sales(lines, rules), multi_lot_sales, CLEAN_SALE_KEY
    ).selectExpr(
        "src_order",
        "departement",
        "code_commune",
        "n_lots",
        "prix_m2",
        "prix_m2 / n_lots AS prix_m2_per_lot",
    )


def split_sale_suspects(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find sales whose keys differ only by commune, likely one deed with a double-counted price."""
    keyed_lines = filter_ordinary_sales(lines).filter(
        "date_mutation IS NOT NULL AND no_disposition IS NOT NULL AND code_commune_dvf IS NOT NULL"
    )
    deed_key = ["valeur", "annee", "departement", "date_mutation", "no_disposition"]
    return (
        cleaning.validate_sales(cleaning.summarise_sales(keyed_lines, rules), rules)
        .filter(IS_SALE)
        .groupBy(*deed_key)
        .agg(
            F.expr("count(DISTINCT code_commune) AS n_communes"),
            F.expr("min(DISTINCT code_commune) AS first_code_commune"),
            F.expr("count(*) AS n_sales"),
            F.expr("count_if(reason IS NULL) AS n_clean"),
        )
        .filter("n_communes > 1")
        .selectExpr(
            *deed_key[1:],
            "valeur",
            "n_communes",
            "first_code_commune",
            "n_sales",
            "n_clean",
        )
    )


def commune_name_conflicts(lines: DataFrame) -> DataFrame:
    """Find (code, name) pairs where the code has multiple names or the name has multiple codes."""
    named_lines = lines.filter("commune IS NOT NULL AND code_commune_dvf IS NOT NULL")
    # Pre-aggregate so codes are derived once per raw spelling, not once per line.
    spelling_counts = named_lines.groupBy(
        "code_departement", "code_commune_dvf", "commune"
    ).count()
    return (
        with_commune_code(with_department(spelling_counts))
        .filter("code_commune IS NOT NULL")
        .groupBy("code_commune", "commune")
        .agg(F.expr("sum(count) AS n_lines"))
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY code_commune) AS n_names",
            "count(*) OVER (PARTITION BY commune) AS n_codes",
        )
        .filter("n_names > 1 OR n_codes > 1")
    )


def audit_sample(
    lines: DataFrame, per_department: int = 50, seed: int = 0
) -> DataFrame:
    """Sample sales, stratified by department, and return all their lines with sampling weights.

    The sales with the lowest key hashes are selected, so the sample is independent of row order
    and each task emits at most ``per_department`` sales per department.
    """
    sales = materialize(
        sale_lines(lines).groupBy(*SALE_KEY).agg(F.expr("min(src_order) AS first_line"))
    )
    sample_window = Window.partitionBy("departement").orderBy(
        fingerprint(*SALE_KEY, seed=seed), "first_line"
    )
    weights = sales.groupBy("departement").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_department))).alias("weight")
    )
    sampled_sales = materialize_lookup(
        sales.withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= per_department)
        .join(weights, "departement")
    )
    return join_null_safe(
        type_lines(filter_ordinary_sales(lines)), sampled_sales, SALE_KEY
    ).selectExpr("src_order", "departement", "type_local", "first_line", "weight")


def release_diff(
    old_lines: DataFrame, new_lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the clean sales a new release adds, removes or changes in the departments it covers.

    The sale value is part of the key, so a corrected value appears as a removal and an addition.
    """
    new_departments = materialize_lookup(
        with_department(new_lines).select("departement").distinct()
    )
    baseline_lines = with_department(old_lines).join(
        new_departments, "departement", "left_semi"
    )
    change_type = """
        CASE WHEN old.src_order IS NULL THEN 'added' WHEN new.src_order IS NULL THEN 'removed'
             WHEN old.type_local <> new.type_local
               OR old.surface_reelle_bati <> new.surface_reelle_bati THEN 'changed' END
    """
    old_sales, new_sales = (
        cleaning.clean_sales(lines, rules) for lines in (baseline_lines, new_lines)
    )
    return (
        join_versions(old_sales, new_sales, CLEAN_SALE_KEY)
        .selectExpr(
            "old.src_order AS old_src_order",
            "new.src_order AS new_src_order",
            f"{change_type} AS outcome",
            "annee",
            "departement",
            "coalesce(old.code_commune, new.code_commune) AS code_commune",
            "old.prix_m2 AS old_prix_m2",
            "new.prix_m2 AS new_prix_m2",
        )
        .filter("outcome IS NOT NULL")
    )
