"""Numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_missing(col: Column | str) -> Column:
    """Null or NaN becomes 0.0; other values pass through as double."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def lenient_number(col: Column | str, kind: str = "double") -> Column:
    """Scraped text to a number: '--', empty or unparsable text gives 0.

    Only decimal text counts as a number (a sign, digits, one point, for
    doubles also an exponent), so forms such as '1d' or '7.5' for an integer do
    not sneak through.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    pattern = r"^[+-]?[0-9]+$" if kind in ("int", "bigint", "long") else r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    parsed = F.when(c.rlike(pattern), c.try_cast(kind))
    return F.coalesce(parsed, F.lit(0).cast(kind))
