"""Quarterly price indices that control for changes in the mix of dwellings sold.

Spark aggregates the sales by commune and quarter, or by pair of quarters. Each task then solves
a least-squares problem with one unknown per quarter, regardless of the number of sales.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.lines import with_sale_date

# Pickle the solvers below by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mix_adjusted_price_index(sales: DataFrame) -> DataFrame:
    """Compute a quarterly index per department and property type, controlling for commune effects.

    The quarter with the most sales is 100. Quarters not connected to it through communes are null.
    """
    schema = (
        "departement string, type_local string, quarter_start date, nb_ventes bigint,"
        " price_index double"
    )
    return (
        with_sale_date(sales)
        .where("sale_date IS NOT NULL")
        .groupBy(
            "departement",
            "type_local",
            "code_commune",
            _quarter_start("sale_date", "quarter"),
        )
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(prix_m2)) AS total"))
        .groupBy("departement", "type_local")
        .applyInPandas(_fit_commune_and_quarter_effects, schema)
    )


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Fit a quarterly index per property type to the log price changes of resold dwellings.

    The quarter with the most pairs is 100. Quarters not connected to it through pairs are null.
    """
    schema = "type_local string, quarter_start date, n_pairs bigint, price_index double"
    quarters = _quarter_start("previous_date", "bought"), _quarter_start(
        "sale_date", "sold"
    )
    return (
        pairs.groupBy("type_local", *quarters)
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(value_ratio)) AS total"))
        .where("bought <> sold")
        .groupBy("type_local")
        .applyInPandas(_fit_quarter_levels, schema)
    )


def _quarter_start(date_col: str, alias: str) -> Column:
    return F.trunc(date_col, "quarter").alias(alias)


def _fit_commune_and_quarter_effects(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    commune_idx, communes = pd.factorize(cells["code_commune"], sort=True)
    quarter_idx, quarters = pd.factorize(cells["quarter"], sort=True)
    counts, totals = np.zeros((2, len(communes), len(quarters)))
    counts[commune_idx, quarter_idx] = cells["n"]
    totals[commune_idx, quarter_idx] = cells["total"]

    # Eliminate the commune effects to get normal equations in the quarter effects only.
    shares = counts / counts.sum(axis=1, keepdims=True)
    n_sales = counts.sum(axis=0)
    rhs = totals.sum(axis=0) - shares.T @ totals.sum(axis=1)
    return pd.DataFrame(
        {
            "departement": key[0],
            "type_local": key[1],
            "quarter_start": quarters,
            "nb_ventes": n_sales.astype("int64"),
            "price_index": _solve_price_index(
                shares.T @ counts, rhs, base=n_sales.argmax()
            ),
        }
    )


def _fit_quarter_levels(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    codes, quarters = pd.factorize(
        pd.concat([cells["bought"], cells["sold"]]), sort=True
    )
    bought_idx, sold_idx = np.split(codes, 2)
    counts, totals = np.zeros((2, len(quarters), len(quarters)))
    counts[bought_idx, sold_idx] = cells["n"]
    totals[bought_idx, sold_idx] = cells["total"]

    adjacency = counts + counts.T
    n_pairs = adjacency.sum(axis=0)
    rhs = totals.sum(axis=0) - totals.sum(axis=1)
    return pd.DataFrame(
        {
            "type_local": key[0],
            "quarter_start": quarters,
            "n_pairs": n_pairs.astype("int64"),
            "price_index": _solve_price_index(adjacency, rhs, base=n_pairs.argmax()),
        }
    )


def _solve_price_index(adjacency: np.ndarray, rhs: np.ndarray, base: int) -> np.ndarray:
    """Solve ``laplacian(adjacency) @ log_index = rhs`` and return the index with ``base`` at 100.

    Quarters that are not connected to the base get NaN, which becomes null in Spark.
    """
    connected = np.arange(len(adjacency)) == base
    while (frontier := adjacency[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    log_index = np.where(connected, 0.0, np.nan)
    connected[base] = False
    laplacian = np.diag(adjacency.sum(axis=0)) - adjacency
    log_index[connected] = np.linalg.solve(
        laplacian[np.ix_(connected, connected)], rhs[connected]
    )
    return 100 * np.exp(log_index)
