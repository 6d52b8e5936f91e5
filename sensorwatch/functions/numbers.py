"""Lenient number parsing for values that arrive as JSON numbers or as (padded) text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included (``trim`` removes spaces only)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; NULL text gives NULL."""
    return strip_space(c).rlike(DECIMAL_PATTERN)


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def lenient_double(c: Column) -> Column:
    """Text or raw JSON number to double; NULL unless it reads as a finite decimal number."""
    t = strip_space(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & is_finite(d), d)


def lenient_float(c: Column) -> Column:
    """Text or raw JSON number to float32; NULL unless it reads as a finite number in float32."""
    t = strip_space(c)
    f = t.try_cast("float")
    return F.when(t.rlike(DECIMAL_PATTERN) & is_finite(f), f)


def truncate_to_long(c: Column) -> Column:
    """Truncate toward zero, as an integer point field is written (97.9 -> 97, -97.9 -> -97)."""
    return F.when(c.isNotNull(), c.try_cast("long"))
