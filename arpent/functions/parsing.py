"""Parse raw text into typed columns. Invalid values become null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.numbers import finite_or_null

# The characters with the Unicode White_Space property. Spark's trim() removes only U+0020.
ASCII_WHITESPACE = " \t\n\v\f\r"
UNICODE_WHITESPACE = (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_AMOUNT_PATTERN = r"\A\d{1,15}+(?:,\d++)?+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_SINCE_1900_PATTERN = r"\A\d\d/\d\d/(?:19|[2-9]\d)\d\d\z"


def strip_whitespace(text: Column) -> Column:
    """Trim all leading and trailing whitespace, including tabs and no-break spaces."""
    # Trim cost grows with the size of the character list, and nearly all codes are plain ASCII.
    ascii_case = F.when(
        F.octet_length(text) == F.length(text), F.btrim(text, F.lit(ASCII_WHITESPACE))
    )
    return ascii_case.otherwise(
        F.btrim(text, F.lit(ASCII_WHITESPACE + UNICODE_WHITESPACE))
    )


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def parse_number(text: Column) -> Column:
    """Parse decimal-point or exponent notation. A plain cast also accepts ``12d`` and ``NaN``."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point. Thousands separators are invalid.

    Nearly all amounts are plain digits, which cannot overflow and skip the slower general check.
    """
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(number)
    )


def parse_day(text: Column) -> Column:
    """Parse a strict dd/mm/yyyy date. Only valid dates from 1900 onwards are accepted."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DATE_SINCE_1900_PATTERN), iso_date.try_cast("date"))


def parse_rooms(text: Column) -> Column:
    """Parse a room count of one to three digits."""
    return F.when(text.rlike(r"\A\d{1,3}\z"), text.try_cast("int"))
