"""Imputation of missing surface areas and suppressed incomes.

Rows are split into two folds by a hash of their key, and each fold is predicted by a model
fitted on the other. Out-of-fold prediction avoids target leakage, so the error on the observed
rows is a fair estimate of the error on the missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import clamp, finite_or_null
from arpent.models.effects import Level, fit_effects
from arpent.models.linear import fit_linear
from arpent.operators.cleaning import (
    filter_relevant_lines,
    validate_sales,
    summarise_sales,
)
from arpent.operators.incomes import commune_incomes
from arpent.operators.lines import with_rooms
from arpent.rules import DEFAULT_RULES, CleaningRules
from arpent.scratch import materialize

# Plausible (minimum, default, maximum) values. The default is used when there is no prediction.
SURFACE_RANGE = (5.0, 70.0, 2_000.0)
INCOME_RANGE = (1_000.0, 22_000.0, 200_000.0)

_RATE_COLUMNS = ("taux_pauvrete", "taux_chomage", "taux_locataires")

_PRICE_LEVELS = (
    Level(("half",)),
    Level(("half", "departement"), prior=1),
    Level(("half", "code_commune"), prior=2),
)


def impute_missing_surfaces(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Predict the surface area of every clean sale and every single dwelling that lacks one.

    The model uses two features: the number of rooms, and the surface area implied by the sale
    value at the commune's typical price per square metre.
    """
    validated = validate_sales(
        summarise_sales(filter_relevant_lines(lines, rules), rules), rules
    )
    dwellings = materialize(
        with_rooms(
            validated.filter("coalesce(reason, 'bad_surface') = 'bad_surface'")
        ).selectExpr(
            "src_order",
            "departement",
            "code_commune",
            "type_local",
            "valeur",
            "if(reason IS NULL, surface, NULL) AS surface",
            "least(coalesce(rooms, 0), 12) AS rooms",
            _fold_sql("src_order"),
        )
    )
    training = dwellings.filter("surface IS NOT NULL")
    price_effects = fit_effects(training, "ln(valeur / surface)", _PRICE_LEVELS)
    # A nominal or mistyped sale value implies an implausible area, so the default is used instead.
    log_area = "ln(valeur) - effect"
    in_range = f"{log_area} BETWEEN ln(8) AND ln(800)"
    model = fit_linear(
        price_effects.apply(training),
        target="ln(surface)",
        features=[
            f"if({in_range}, {log_area}, ln({SURFACE_RANGE[1]}))",
            "ln(greatest(rooms, 1))",
        ],
        variant="concat_ws('/', half, type_local, rooms > 0)",
    )
    predicted = _exp_and_clamp(SURFACE_RANGE, model.prediction()).alias(
        "predicted_surface"
    )
    scored = price_effects.apply(_swap_folds(dwellings))
    return scored.select("src_order", "type_local", "surface", predicted)


def impute_missing_incomes(indicators: DataFrame, prices: DataFrame) -> DataFrame:
    """Predict each commune's income from its population, socioeconomic rates and prices."""
    local_prices = prices.groupBy(
        F.col("code_commune").alias("code_commune_insee")
    ).agg(F.expr("round(sum(nb_ventes * prix_m2_median) / sum(nb_ventes)) AS price"))
    features = ["population", *_RATE_COLUMNS, "price"]
    communes = materialize(
        commune_incomes(indicators, carry=["population", *_RATE_COLUMNS])
        .filter("code_commune_insee IS NOT NULL")
        .join(local_prices, "code_commune_insee", "left")
        .withColumns({c: finite_or_null(F.log1p(c)) for c in features})
        .selectExpr(
            "code_commune_insee",
            "revenu_median",
            *features,
            _fold_sql("code_commune_insee"),
        )
    )
    model = fit_linear(
        communes.filter("revenu_median > 0"),
        target="ln(revenu_median)",
        features=[
            term
            for c in features
            for term in (f"coalesce({c}, 0)", f"int({c} IS NULL)")
        ],
        # The poverty rate is the strongest predictor, so fit a separate model where it is missing.
        variant="concat_ws('/', half, taux_pauvrete IS NULL)",
    )
    predicted = _exp_and_clamp(INCOME_RANGE, model.prediction()).alias(
        "predicted_revenu"
    )
    return _swap_folds(communes).select(
        "code_commune_insee", "revenu_median", predicted
    )


def _fold_sql(key: str) -> str:
    return f"xxhash64({key}) < 0 AS half"


def _swap_folds(df: DataFrame) -> DataFrame:
    return df.withColumn("half", ~F.col("half"))


def _exp_and_clamp(
    value_range: tuple[float, float, float], log_value: Column
) -> Column:
    min_value, default, max_value = value_range
    return clamp(F.coalesce(F.exp(log_value), F.lit(default)), min_value, max_value)
