"""Root resolution and connected components in a logarithmic number of iterations.

Each iteration runs a few aggregations and equi-joins on materialized tables, which lets Spark
split a high-degree node's neighbours across several tasks. Its result is materialized and replaces
the previous one, so losing an executor only recomputes that iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.scratch import (
    broadcast_if_small,
    drop_materialized,
    materialize,
    replace_materialized,
)


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow ``(node, target)`` links, at most one per node, to a root with no outgoing link.

    Returns ``(node, root)``, excluding nodes that are on a cycle or lead into one. Uses pointer
    jumping: each iteration doubles the distance that a link spans.
    """
    return _find_chain_roots(links).filter("settled").drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``(a, b)`` edges to the smallest node in its component.

    Returns ``(node, root)`` for non-root nodes only. Each iteration links every node to its
    smallest neighbour, if smaller than itself, and contracts the resulting trees into their roots.
    """
    contractions = []
    edges = materialize(_distinct_edges(edges))
    while not edges.isEmpty():
        parent_links = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("target")
        )
        roots = _find_chain_roots(parent_links)
        contractions.append(roots)
        contracted = replace_by_root(replace_by_root(edges, "a", roots), "b", roots)
        edges = replace_materialized(edges, _distinct_edges(contracted))
    if not contractions:
        return edges.selectExpr("b AS node", "a AS root")

    components = contractions.pop()
    for roots in reversed(contractions):
        merged = replace_by_root(roots, "root", components).unionByName(components)
        components = replace_materialized(components, merged)
    drop_materialized(edges, *contractions)
    return components.drop("settled")


def replace_by_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if any, from the materialized ``roots``."""
    lookup = broadcast_if_small(roots).selectExpr(
        "node AS old_node", "root AS new_node"
    )
    return (
        df.join(lookup, F.expr(f"{column} = old_node"), "left")
        .withColumn(column, F.expr(f"coalesce(new_node, {column})"))
        .drop("old_node", "new_node")
    )


def _find_chain_roots(links: DataFrame) -> DataFrame:
    """Materialize ``(node, root, settled)``. ``settled`` is false for nodes that reach a cycle."""
    state = materialize(links.selectExpr("node", "target AS root", "false AS settled"))
    n_unresolved = None
    while True:
        next_hops = state.selectExpr("node AS via", "root AS beyond", "settled AS ends")
        next_state = state.join(
            broadcast_if_small(next_hops), F.expr("root = via"), "left"
        ).selectExpr(
            "node", "coalesce(beyond, root) AS root", "coalesce(ends, true) AS settled"
        )
        state = replace_materialized(state, next_state)
        prev_n_unresolved = n_unresolved
        n_unresolved = state.filter("NOT settled").count()
        # The unresolved node nearest a root always resolves, so no progress means only cycles remain.
        if n_unresolved in (0, prev_n_unresolved):
            return state


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
