"""Column expressions on whole texts shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: str | Column) -> Column:
    """The text with A-Z in lower case and all else unchanged; null is empty."""
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lowered = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(value.rlike("[A-Z]"), lowered).otherwise(value)


def text_key(text: str | Column) -> Column:
    """Small key that equal texts share, to join results back to rows whatever
    their ids: the length and a 64-bit hash."""
    value = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat_ws("-", F.octet_length(value), F.xxhash64(value))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]
