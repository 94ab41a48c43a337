"""Encoding rows as keyed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, key: Column, fields: Sequence[Column | str]) -> DataFrame:
    """``(key binary, value binary)``: the key's UTF-8 bytes and a UTF-8 JSON
    object of ``fields`` (null fields are left out)."""
    return df.select(F.encode(key, "UTF-8").alias("key"),
                     F.encode(F.to_json(F.struct(*fields)), "UTF-8").alias("value"))
