"""Text helpers: UTF-8 decoding and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(c: Column) -> Column:
    """Binary to text; each invalid UTF-8 sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(c.cast("string"))


def utf8_text_or_null(c: Column) -> Column:
    """Binary to text when it is valid UTF-8, else NULL."""
    t = c.cast("string")
    return F.when(F.is_valid_utf8(t), t)


def words(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{Nd}]+"), lambda w: w != F.lit(""))
