"""Arithmetic helpers that keep results NULL instead of raising under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Plain ratio ``numerator / denominator``.

    NULL when either side is NULL or the denominator is 0; ANSI division
    would raise on a zero divisor instead.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def text_to_double(text: Column) -> Column:
    """Parse decimal number text to double; NULL for any other text.

    A cast alone would also take ``NaN``, ``Infinity`` and Java suffixes such as ``12d``.
    """
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both timestamps without zone)."""
    return F.timestamp_diff("MICROSECOND", start, end)
