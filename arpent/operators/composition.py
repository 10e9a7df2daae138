"""Sale composition, including the land, block and commercial sales that cleaning drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.cleaning import PREMISES_COLUMNS, SALE_KEY
from arpent.operators.lines import classify_premises, sale_lines
from arpent.operators.ordering import with_preceding_row_count
from arpent.rules import DEFAULT_RULES, CleaningRules
from arpent.scratch import materialize


def deduplicate_premises(lines: DataFrame) -> DataFrame:
    """Deduplicate by sale and premises, adding ``first_line`` and ``n_lines``. Land has a null type."""
    return (
        sale_lines(lines)
        .groupBy(*SALE_KEY, *PREMISES_COLUMNS)
        .agg(F.expr("min(src_order) AS first_line"), F.expr("count(*) AS n_lines"))
    )


def sale_composition(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per sale, with its line count and distinct premises count per category.

    ``total_surface`` sums the dwelling surfaces, and is null unless all of them are positive.
    """
    return (
        classify_premises(deduplicate_premises(lines), rules)
        .groupBy(*SALE_KEY)
        .agg(
            F.expr("min(first_line) AS first_line"),
            F.expr("sum(n_lines) AS n_lines"),
            F.expr("count_if(is_dwelling) AS n_dwellings"),
            F.expr("count_if(is_outbuilding) AS n_outbuildings"),
            F.expr("count_if(is_other) AS n_other"),
            F.expr(
                "if(count_if(is_dwelling AND surface > 0) = count_if(is_dwelling),"
                " sum(if(is_dwelling, surface, NULL)), NULL) AS total_surface"
            ),
        )
        .withColumn("single_dwelling", F.expr("n_dwellings = 1 AND n_other = 0"))
    )


def with_mutation_id(sales: DataFrame) -> DataFrame:
    """Add ``mutation_id``, a zero-based row number per year and department, in key order."""
    bucketed = materialize(
        sales.withColumn("value_band", F.expr("floor(log2(valeur))"))
    )
    numbered = with_preceding_row_count(
        bucketed,
        keys=["annee", "departement"],
        block=["date_mutation", "no_disposition", "value_band"],
        order=["valeur", "code_commune_dvf"],
    )
    return numbered.withColumnRenamed("rows_before", "mutation_id").drop("value_band")
