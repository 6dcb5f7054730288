"""Strict text-to-number parsing as column expressions.

Landed files and queue payloads hold untrusted text. A cell is an integer only
if it is optional-sign digits, and a double only if it is a finite decimal
number with an optional exponent; anything else (``n/a``, ``12,5``, ``NaN``,
``1e400``) is a bad cell. Everything here is a built-in expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NULL_TOKEN = "\\N"


def parse_int(text: Column) -> Column:
    """Integer value of ``text``, or null when it is not optional-sign digits in range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Double value of ``text``, or null unless it is a finite decimal number."""
    value = text.try_cast("double")
    return F.when(text.rlike(DOUBLE_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def is_bad_int(text: Column) -> Column:
    """True when ``text`` is present but not a valid integer cell."""
    return text.isNotNull() & parse_int(text).isNull()


def is_bad_double(text: Column) -> Column:
    """True when ``text`` is present but not a finite decimal cell."""
    return text.isNotNull() & parse_double(text).isNull()
