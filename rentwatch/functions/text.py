"""Text cleaning expressions shared by the normalisation stages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, non-breaking spaces included).
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# The Unicode White_Space characters, the same set EDGE_WHITESPACE matches, for a plain trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A decimal number as the sites print it once labels are removed: digits, optionally '.' and digits.
DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Month/day/four-digit-year with one- or two-digit month and day.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends; null stays null.

    A character-set trim: it removes exactly what EDGE_WHITESPACE matches, without a regex.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def remove_tokens(col: Column, tokens: Iterable[str]) -> Column:
    """Remove each token literally (case-sensitive), everywhere it occurs, in the given order."""
    for token in tokens:
        col = F.replace(col, F.lit(token), F.lit(""))
    return col


def to_decimal(col: Column) -> Column:
    """The number a text holds, or null when it is not a plain decimal (so 'NaN' or '2f' fail)."""
    return F.when(col.rlike(DECIMAL), col.cast("double"))


def mdy_date(col: Column) -> Column:
    """Parse M/d/yyyy (one- or two-digit month and day); anything else, or an invalid day, is null."""
    return F.when(col.rlike(MONTH_DAY_YEAR), F.try_to_date(col, "M/d/yyyy"))


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal at the start of a day (or at the given wall-clock time)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
