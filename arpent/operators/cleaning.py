"""Clean raw lines into one priced row per single-dwelling sale.

A sale has one line per premises, lot and parcel, and every line repeats the total price. The
source files have no sale identifier, so lines are grouped by the composite ``SALE_KEY``.

Cleaning only needs to know whether a sale has exactly one distinct dwelling, which is true when
its min and max dwelling are equal. A sale's *summary* therefore has a fixed size regardless of
its line count. Summaries are aggregated map-side, so cleaning takes one shuffle that large sales
cannot skew. They can also be merged in any order, which supports late-arriving lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent import schemas
from arpent.operators.joins import join_null_safe
from arpent.operators.lines import (
    classify_premises,
    filter_ordinary_sales,
    sale_lines,
    type_lines,
    with_commune_code,
)
from arpent.rules import DEFAULT_RULES, SALE_NATURE, CleaningRules

# The most selective columns come first to keep key comparisons cheap.
SALE_KEY = (
    "valeur",
    "date_mutation",
    "code_commune_dvf",
    "departement",
    "no_disposition",
    "annee",
    "nature_mutation",
)

# Columns that identify distinct premises within a sale. A house is repeated once per parcel.
PREMISES_COLUMNS = (
    "type_local",
    "surface",
    "nombre_pieces_principales",
    "no_voie",
    "voie",
)

FILE_ORDER = ("src_order",)

# Clean sales store the parsed numbers under the raw column names.
_OUTPUT_COLUMN_NAMES = {"valeur": "valeur_fonciere", "surface": "surface_reelle_bati"}
CLEAN_SALE_KEY = tuple(_OUTPUT_COLUMN_NAMES.get(name, name) for name in SALE_KEY)

# Matches validated rows that represent a sale, whether clean or rejected.
IS_SALE = "coalesce(reason, '') NOT IN ('no_department', 'not_a_sale', 'bad_value')"


def clean_sales(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sale that passes ``rules``, with values from its dwelling's first line.

    ``carry`` lists additional raw columns to pass through from that line.
    """
    summaries = summarise_sales(filter_relevant_lines(lines, rules), rules, carry=carry)
    return select_valid_sales(validate_sales(summaries, rules), carry)


def get_clean_sales_with_commune(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Return clean sales with a commune code. Filtering the raw column allows predicate pushdown."""
    return clean_sales(lines.filter("code_commune_dvf IS NOT NULL"), rules, carry)


def filter_relevant_lines(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the lines that affect a sale's validity, which excludes land and outbuildings."""
    return filter_ordinary_sales(lines).filter(
        F.col("type_local") != rules.tolerated_type
    )


def summarise_sales(
    lines: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    order: Sequence[str] = FILE_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate batch or streaming lines by ``SALE_KEY``. ``order`` determines the first line."""
    dwelling_fields = [
        f"struct({', '.join(PREMISES_COLUMNS)}) AS premises",
        *order,
        "commune",
        *carry,
    ]
    line_summaries = classify_premises(type_lines(lines), rules).selectExpr(
        *SALE_KEY,
        f"if(is_dwelling, struct({', '.join(dwelling_fields)}), NULL) AS least_dwelling",
        "is_other AS has_other",
    )
    return _aggregate_by_sale_key(
        line_summaries, greatest_dwelling="least_dwelling.premises", n_lines="1"
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of each sale. Duplicate summaries affect only ``n_lines``."""
    return _aggregate_by_sale_key(
        summaries, greatest_dwelling="greatest_dwelling", n_lines="n_lines"
    )


def _aggregate_by_sale_key(
    summaries: DataFrame, greatest_dwelling: str, n_lines: str
) -> DataFrame:
    # Structs force a sort-based aggregation. A leading hash resolves most comparisons on one integer.
    return (
        summaries.groupBy(F.expr(f"hash({', '.join(SALE_KEY)}) AS key_hash"), *SALE_KEY)
        .agg(
            F.expr("min(least_dwelling) AS least_dwelling"),
            F.expr(f"max({greatest_dwelling}) AS greatest_dwelling"),
            F.expr("max(has_other) AS has_other"),
            F.expr(f"sum({n_lines}) AS n_lines"),
        )
        .drop("key_hash")
    )


def validate_sales(
    summaries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add each sale's price per square metre and first rejection ``reason`` (null if valid).

    Composition is checked before surface: a second dwelling counts even if it has no surface.
    """
    price = F.col("prix_m2")
    reason = (
        _line_rejection_reason()
        .when(F.expr("premises IS NULL"), "no_dwelling")
        .when(F.expr("premises <> greatest_dwelling"), "several_dwellings")
        .when(F.expr("has_other"), "other_premises")
        .when(F.expr("surface IS NULL OR surface <= 0"), "bad_surface")
        .when(price < rules.min_price_m2, "below_band")
        .when(price > rules.max_price_m2, "above_band")
    )
    return (
        with_commune_code(summaries)
        .selectExpr("*", "least_dwelling.*", "least_dwelling.premises.*")
        .withColumn("prix_m2", F.expr("try_divide(valeur, surface)"))
        .withColumn("reason", reason)
        .drop("least_dwelling", "greatest_dwelling", "premises", "has_other")
    )


def select_valid_sales(validated: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the sales that passed validation, projected to the clean sales schema."""
    return (
        validated.filter("reason IS NULL")
        .withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
        .selectExpr(*schemas.parse_schema(schemas.CLEAN_SALES), *carry)
    )


def get_invalidated_sale_keys(validated: DataFrame) -> DataFrame:
    """Return the ``CLEAN_SALE_KEY`` of rejected sales that may have been valid with fewer lines."""
    invalidated = validated.filter("reason IN ('several_dwellings', 'other_premises')")
    return invalidated.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).selectExpr(
        *CLEAN_SALE_KEY
    )


def get_rejected_lines(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw lines that are not part of a clean sale, with ``departement`` and ``reason``.

    Lines that fail row-level checks are rejected without a shuffle. Spark's adaptive skew join
    splits the lines of a very large sale across several tasks.
    """
    output_columns = [*lines.columns, "departement", "reason"]
    invalid_lines = (
        type_lines(lines)
        .withColumn("reason", _line_rejection_reason())
        .filter("reason IS NOT NULL")
    )
    validated = validate_sales(summarise_sales(sale_lines(lines), rules), rules)
    reasons = validated.filter("reason IS NOT NULL").selectExpr(*SALE_KEY, "reason")
    rejected_sale_lines = join_null_safe(sale_lines(lines), reasons, SALE_KEY)
    return invalid_lines.selectExpr(*output_columns).union(
        rejected_sale_lines.selectExpr(*output_columns)
    )


def _line_rejection_reason() -> Column:
    """Build the rejection reason expression for row-level checks on typed lines."""
    return (
        F.when(F.expr("departement IS NULL"), "no_department")
        .when(~F.col("nature_mutation").eqNullSafe(SALE_NATURE), "not_a_sale")
        .when(F.expr("valeur IS NULL OR valeur <= 0"), "bad_value")
    )
