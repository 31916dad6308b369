"""Strict readers for numbers and dates that arrive as text.

Landed files keep every field as text, so each job decides what counts as a
readable number or date.  All readers here return null for anything they do
not accept instead of raising, which keeps ANSI mode on for the rest of the
plan while letting dirty rows flow through.  Everything is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# An integer: optional sign and digits.
INTEGER_NUMBER = r"[+-]?[0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (null stays null)."""
    return _col(c).rlike(rf"\A(?:{pattern})\z")


def read_decimal(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal number.

    ``' 250.0'`` and ``'1.2e3'`` are read; ``'n/a'``, ``'12,5'``, ``'NaN'``,
    empty text and null give null.
    """
    t = F.trim(_col(c))
    return F.when(full_match(t, DECIMAL_NUMBER), t.try_cast("double"))


def is_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(full_match(F.trim(_col(c)), DECIMAL_NUMBER), F.lit(False))


def read_int(c: Column | str) -> Column:
    """Trimmed text read as a 32-bit integer: sign and digits only, in range."""
    t = F.trim(_col(c))
    return F.when(full_match(t, INTEGER_NUMBER), t.try_cast("int"))


def read_date(c: Column | str, pattern: str) -> Column:
    """A valid calendar date written exactly in ``pattern``, else null.

    ``pattern`` uses Spark datetime letters, for example ``dd-MM-yyyy``.  The
    text must have exactly the pattern's shape (two-digit day and month, four
    digit year), and impossible dates such as ``31-02-1990`` give null.
    """
    shape = (
        pattern.replace("dd", "[0-9]{2}")
        .replace("MM", "[0-9]{2}")
        .replace("yyyy", "[0-9]{4}")
    )
    c = _col(c)
    # A cast of the ISO form checks the calendar and is much cheaper than parsing by a pattern.
    part = lambda letters: F.substring(c, pattern.index(letters) + 1, len(letters))
    iso = F.concat_ws("-", part("yyyy"), part("MM"), part("dd"))
    return F.when(full_match(c, shape), iso.try_cast("date"))


def read_day_month_year(c: Column | str) -> Column:
    """Birthday text ``dd-MM-yyyy`` as a date."""
    return read_date(c, "dd-MM-yyyy")


def read_purchase_date(c: Column | str) -> Column:
    """Purchase date text ``dd/MM/yyyy`` as a date."""
    return read_date(c, "dd/MM/yyyy")


def read_day_key(c: Column | str) -> Column:
    """Day key text ``yyyyMMdd`` as a date."""
    return read_date(c, "yyyyMMdd")
