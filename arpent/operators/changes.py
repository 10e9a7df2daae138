"""Change detection between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arpent.operators.joins import join_null_safe


def join_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join two versions on ``key``, with their rows in ``old`` and ``new`` structs.

    The join is null-safe. A struct is null if the key is missing from that version.
    """
    row = f"struct({', '.join(old.columns)})"
    return join_null_safe(
        old.selectExpr(*key, f"{row} AS old"),
        new.selectExpr(*key, f"{row} AS new"),
        key,
        "full",
    )


def append_inserts(
    pairs: DataFrame, inserts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append rows known to have no old version to :func:`join_versions` output, without a join."""
    return pairs.unionByName(
        inserts.selectExpr(*key, "struct(*) AS new"), allowMissingColumns=True
    )
