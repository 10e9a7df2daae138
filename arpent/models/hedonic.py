"""Hedonic regression of price per square metre on surface area, rooms and time, within communes."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.lines import with_rooms, with_sale_date

# Single-letter names, so that ``sr`` can denote the sum of cross products of s and r.
_VARIABLES = {
    "s": "ln(surface_reelle_bati)",
    "r": "double(rooms)",
    "t": "unix_date(sale_date) / 365.25D",
    "y": "ln(prix_m2)",
}

# The regressors are treated as collinear if their correlation matrix has a smaller determinant.
_MIN_DETERMINANT = 1e-10
# A regressor with a smaller variance is constant up to rounding error.
_MIN_VARIANCE = 1e-22


def hedonic_price_model(sales: DataFrame, min_sales: int = 50) -> DataFrame:
    """Fit log price by least squares with commune fixed effects, per department and property type.

    The factors are the price multipliers for doubling the surface area, one more room and one more
    year; they are null if not identifiable. Centring within each commune absorbs the fixed effects,
    leaving a 3 x 3 system that is solved using cofactors.
    """
    pairs = ["".join(pair) for pair in combinations_with_replacement(_VARIABLES, 2)]
    is_identifiable = (
        f"least(ss, rr, tt) > {_MIN_VARIANCE} * nb_ventes"
        f" AND volume > {_MIN_DETERMINANT} * ss * rr * tt"
    )
    return (
        with_rooms(with_sale_date(sales))
        .filter("sale_date IS NOT NULL AND rooms > 0")
        .selectExpr("*", *[f"{expr} AS {name}" for name, expr in _VARIABLES.items()])
        .groupBy("departement", "type_local", "code_commune")
        .agg(
            F.expr("count(*) AS n"),
            *[F.expr(f"covar_pop({a}, {b}) AS {a}{b}") for a, b in pairs],
        )
        .groupBy("departement", "type_local")
        .agg(
            F.expr("sum(n) AS nb_ventes"),
            *[F.expr(f"sum(n * {ab}) AS {ab}") for ab in pairs],
        )
        .filter(F.col("nb_ventes") >= min_sales)
        .selectExpr(
            "*",
            "rr * tt - rt * rt AS c_ss",
            "st * rt - sr * tt AS c_sr",
            "sr * rt - st * rr AS c_st",
            "ss * tt - st * st AS c_rr",
            "sr * st - ss * rt AS c_rt",
            "ss * rr - sr * sr AS c_tt",
        )
        .selectExpr("*", "ss * c_ss + sr * c_sr + st * c_st AS volume")
        .selectExpr("*", f"if({is_identifiable}, volume, NULL) AS det")
        .selectExpr(
            "*",
            "(c_ss * sy + c_sr * ry + c_st * ty) / det AS per_surface",
            "(c_sr * sy + c_rr * ry + c_rt * ty) / det AS per_room",
            "(c_st * sy + c_rt * ry + c_tt * ty) / det AS per_year",
        )
        .selectExpr(
            "departement",
            "type_local",
            "nb_ventes",
            "pow(2, per_surface) AS surface_factor",
            "exp(per_room) AS room_factor",
            "exp(per_year) AS yearly_factor",
            "sqrt(abs(yy - per_surface * sy - per_room * ry - per_year * ty) / nb_ventes) AS rmse",
        )
    )
