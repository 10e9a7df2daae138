"""Official commune codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.parsing import strip_whitespace, zero_pad

# Sales in Paris, Lyon and Marseille are recorded by district: district code prefix -> city code.
CITY_CODE_BY_DISTRICT_PREFIX = {"751": "75056", "6938": "69123", "132": "13055"}


def department_code(raw: Column) -> Column:
    """Return the trimmed department code, or null if it is blank."""
    return F.nullif(strip_whitespace(raw), F.lit(""))


def commune_code(department: Column, raw_number: Column) -> Column:
    """Build the five-character commune code from a trimmed department and a raw commune number.

    Overseas numbers already start with the third digit of their department, so ``971`` and
    ``101`` give ``97101``. A decimal suffix added by a spreadsheet, as in ``228.0``, is dropped.
    """
    prefix = F.when(F.length(department) <= 3, F.lpad(department, 2, "0")).otherwise(
        department
    )
    return F.concat(
        prefix, zero_pad(F.substring_index(strip_whitespace(raw_number), ".", 1), 3)
    )


def parent_code(code: Column) -> Column:
    """Map a district code to its city code. Other codes are returned unchanged."""
    city_codes = [
        F.when(code.startswith(prefix), city)
        for prefix, city in CITY_CODE_BY_DISTRICT_PREFIX.items()
    ]
    return F.coalesce(*city_codes, code)
