"""Joins on nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    if how == "full":
        coalesced_keys = {
            key: F.expr(f"coalesce({key}, {alias})")
            for key, alias in right_aliases.items()
        }
        joined = joined.withColumns(coalesced_keys)
    return joined.drop(*right_aliases.values())
