"""Valuation of the latest year's sales with a model trained on earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import clamp
from arpent.models.effects import Level, fit_effects
from arpent.operators.lines import with_rooms, with_sale_date
from arpent.operators.prices import MARKET_KEY
from arpent.rules import DEFAULT_RULES, CleaningRules
from arpent.scratch import materialize

# Fit location before size, or the premium of expensive communes would be attributed to small flats.
_LEVELS = (
    Level(("departement",), prior=1),
    Level(("code_commune",), prior=1),
    Level(("type_local", "size_class"), prior=20),
    Level(("type_local", "room_class"), prior=50),
    Level(("season",), prior=200),
    Level(("code_commune", "voie"), prior=3),
)


def predict_sale_prices(
    sales: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return actual and predicted prices per square metre for clean sales in the latest ``annee``.

    Log price is modelled as the national mean plus regularised location, size and season effects.
    An unseen street falls back to its commune, and an unseen commune to its department. The
    prediction is null if there are no earlier sales to train on.
    """
    sales = materialize(
        with_rooms(with_sale_date(sales)).selectExpr(
            "src_order",
            "annee",
            *MARKET_KEY,
            "voie",
            "prix_m2",
            "floor(4 * ln(surface_reelle_bati)) AS size_class",
            "least(coalesce(rooms, 0), 6) AS room_class",
            "quarter(sale_date) AS season",
        )
    )
    (max_year,) = sales.agg(F.max("annee")).first()
    training = sales.filter(F.col("annee") < F.lit(max_year))
    (intercept,) = training.agg(F.expr("round(avg(ln(prix_m2)), 4)")).first()
    centred = training.withColumn("excess", F.log("prix_m2") - F.lit(intercept))
    scored = fit_effects(centred, "excess", _LEVELS).apply(
        sales.filter(F.col("annee") == max_year)
    )
    price = clamp(
        F.exp(F.col("effect") + F.lit(intercept)),
        rules.min_price_m2,
        rules.max_price_m2,
    )
    return scored.select(
        "src_order",
        "code_commune",
        "type_local",
        "prix_m2",
        price.alias("predicted_prix_m2"),
    )
