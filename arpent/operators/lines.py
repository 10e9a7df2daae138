"""Row-level transformations on raw transaction lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.geography import commune_code, department_code
from arpent.functions.parsing import parse_day, parse_decimal_comma, parse_rooms
from arpent.rules import DEFAULT_RULES, SALE_NATURE, CleaningRules


def select_lines(
    lines: DataFrame,
    departments: Collection[str] | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Filter lines by department and source file year. ``None`` disables that filter."""
    if years is not None:
        lines = lines.filter(F.col("annee").isin(list(years)))
    if departments is not None:
        lines = lines.filter(
            department_code(F.col("code_departement")).isin(list(departments))
        )
    return lines


def with_department(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``departement``."""
    return lines.withColumn("departement", department_code(F.col("code_departement")))


def type_lines(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``departement`` and the parsed ``valeur`` and ``surface``."""
    return with_department(lines).withColumns(
        {
            "valeur": parse_decimal_comma(F.col("valeur_fonciere")),
            "surface": parse_decimal_comma(F.col("surface_reelle_bati")),
        }
    )


def with_commune_code(df: DataFrame) -> DataFrame:
    """Add the official ``code_commune`` to typed lines or to sales."""
    code = commune_code(F.col("departement"), F.col("code_commune_dvf"))
    return df.withColumn("code_commune", code)


def with_sale_date(df: DataFrame) -> DataFrame:
    """Add the parsed ``sale_date`` to lines or to sales."""
    return df.withColumn("sale_date", parse_day(F.col("date_mutation")))


def with_rooms(df: DataFrame) -> DataFrame:
    """Add the parsed number of ``rooms`` to lines or to sales."""
    return df.withColumn("rooms", parse_rooms(F.col("nombre_pieces_principales")))


def filter_ordinary_sales(lines: DataFrame) -> DataFrame:
    """Drop exchanges, auctions and every other transaction that is not an ordinary sale."""
    return lines.filter(F.col("nature_mutation") == SALE_NATURE)


def sale_lines(lines: DataFrame) -> DataFrame:
    """Return the typed lines of ordinary sales that have a department and a positive value."""
    return filter_valid_department_and_value(type_lines(filter_ordinary_sales(lines)))


def filter_valid_department_and_value(df: DataFrame) -> DataFrame:
    """Keep the typed lines or sale summaries that have a department and a positive value."""
    # The generator blocks predicate pushdown, which would make each filter re-parse its column.
    pushdown_barrier = "inline(array(struct(departement, valeur)))"
    return df.selectExpr("* EXCEPT (departement, valeur)", pushdown_barrier).filter(
        "departement IS NOT NULL AND valeur > 0"
    )


def published_sale_lines(feed: DataFrame) -> DataFrame:
    """Return the feed's sale lines with a valid ``sale_date``, adding publication ``delay_days``."""
    delay_sql = (
        "floor(unix_seconds(published_at) / 86400) - unix_date(sale_date) AS delay_days"
    )
    return (
        with_sale_date(sale_lines(feed))
        .filter("sale_date IS NOT NULL")
        .selectExpr("*", delay_sql)
    )


def classify_premises(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_dwelling``, ``is_outbuilding`` and ``is_other``. All are false for bare land."""
    premises_type = F.col("type_local")
    is_built = premises_type.isNotNull()
    is_dwelling = premises_type.isin(*rules.dwelling_types)
    is_outbuilding = premises_type == rules.tolerated_type
    return df.withColumns(
        {
            "is_dwelling": is_built & is_dwelling,
            "is_outbuilding": is_built & is_outbuilding,
            "is_other": is_built & ~(is_dwelling | is_outbuilding),
        }
    )
