"""Business rules and their defaults."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

# Labels used by the transaction files.
SALE_NATURE = "Vente"
FLAT = "Appartement"
HOUSE = "Maison"
OUTBUILDING = "Dépendance"

# Minimum number of sales needed to rank a commune. With fewer, the median is too unstable.
MIN_SALES = 20

# Default scope of a run: the departments of the Paris region, for one year.
DEFAULT_DEPARTMENTS = "75,77,78,91,92,93,94,95"
DEFAULT_YEAR = 2025


@dataclass(frozen=True)
class CleaningRules:
    """Rules for selecting sales with a reliable price per square metre.

    A sale must include exactly one dwelling, and any other premises must be of ``tolerated_type``.
    Prices outside the band (bounds inclusive) are treated as data entry errors or gifts.
    """

    dwelling_types: tuple[str, ...] = (FLAT, HOUSE)
    tolerated_type: str = OUTBUILDING
    min_price_m2: float = 500.0
    max_price_m2: float = 15_000.0

    def without_band(self) -> CleaningRules:
        """Return a copy of these rules with the price band filter disabled."""
        return replace(self, min_price_m2=0.0, max_price_m2=math.inf)


DEFAULT_RULES = CleaningRules()


def parse_departments(departments: str | Iterable[str] | None) -> list[str] | None:
    """Normalise an iterable or comma-separated string of department codes. ``None`` means all.

    Codes are stripped but never zero-padded: ``1`` and ``01`` are different departments.
    """
    if departments is None:
        return None
    codes = departments.split(",") if isinstance(departments, str) else departments
    return sorted({code.strip() for code in codes} - {""})
