"""Compare automatic outlier detection on sales with manual review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.parsing import strip_whitespace
from arpent.rules import DEFAULT_RULES, CleaningRules

# Valid review verdicts. Any other value, such as "unsure", is ignored.
VERDICTS = ("market", "gift", "relatives", "derelict", "entry_error")


def review_agreement(
    scored_sales: DataFrame, reviews: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count reviewed sales per verdict, and how many the model and the price band each flag.

    ``scored_sales`` is the output of :func:`arpent.models.atypical.detect_atypical_sales`. If a
    sale has several reviews, the latest valid verdict is used.
    """
    latest_verdicts = (
        reviews.withColumn("verdict", F.lower(strip_whitespace(F.col("verdict"))))
        .filter(F.col("verdict").isin(*VERDICTS))
        .groupBy("src_order")
        .agg(F.max_by("verdict", "review_id").alias("verdict"))
    )
    in_band = F.col("prix_m2").between(rules.min_price_m2, rules.max_price_m2)
    return (
        scored_sales.join(latest_verdicts, "src_order")
        .groupBy("verdict")
        .agg(
            F.count("*").alias("n_sales"),
            F.count_if(F.col("atypical_chance") > 0.5).alias("n_atypical"),
            F.count_if(~in_band).alias("n_outside_band"),
        )
    )
