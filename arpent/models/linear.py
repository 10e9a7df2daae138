"""Small per-group linear regressions, fitted from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 penalty, relative to each feature's variance. It only matters for collinear features.
RIDGE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """Coefficients for each value of ``variant``: an intercept, then one slope per feature."""

    variant: str
    features: Sequence[str]
    coefficients: dict[str, list[float]]

    def prediction(self) -> Column:
        """Return the predicted value, or null for a variant not seen in training."""
        cases = []
        for label, coefficients in self.coefficients.items():
            terms = [
                f"{c!r}D * ({x})" for c, x in zip(coefficients, ["1", *self.features])
            ]
            cases.append(
                F.when(F.expr(self.variant) == label, F.expr(" + ".join(terms)))
            )
        return F.coalesce(*cases, F.lit(None).cast("double"))


def fit_linear(
    df: DataFrame, target: str, features: Sequence[str], variant: str
) -> LinearModel:
    """Fit a least-squares regression of ``target`` on ``features`` for each value of ``variant``.

    All three must be non-null SQL expressions, and ``variant`` must have low cardinality.
    Only one Gram matrix per variant is collected to the driver, never the input rows.
    """
    terms = ["1D", *features, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = ", ".join(f"sum(t{i} * t{j})" for i, j in pairs)
    totals = (
        df.selectExpr(
            f"{variant} AS label",
            *[f"double({term}) AS t{i}" for i, term in enumerate(terms)],
        )
        .groupBy("label")
        .agg(F.expr(f"array({sums}) AS sums"))
    )
    coefs = {
        row.label: _solve_normal_equations(row.sums, len(terms))
        for row in totals.collect()
    }
    return LinearModel(variant, features, coefs)


def _solve_normal_equations(upper_triangle: Sequence[float], size: int) -> list[float]:
    moments = np.zeros((size, size))
    moments[np.triu_indices(size)] = upper_triangle
    moments = (moments + np.triu(moments, 1).T) / moments[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    feature_cov = covariance[:-1, :-1]
    penalty = np.diag(RIDGE * np.diag(feature_cov) + 1e-9 * (1 + means[:-1] ** 2))
    slopes = np.linalg.solve(feature_cov + penalty, covariance[:-1, -1])
    # Round for reproducibility: the last digits of floating-point sums depend on row order.
    return [
        float(f"{value:.7f}") for value in (means[-1] - slopes @ means[:-1], *slopes)
    ]
