"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arpent.queries import (
    affordability,
    audits,
    core,
    coverage,
    estimates,
    files,
    jobs,
    market,
    streams,
)

_QUERY_MODULES = (
    core,
    files,
    jobs,
    audits,
    coverage,
    market,
    affordability,
    estimates,
    streams,
)


class Query(NamedTuple):
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    statement: str | None


def discover_queries() -> dict[str, Query]:
    """Return each public query function by name, with its ``<NAME>_SQL`` constant if defined."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
