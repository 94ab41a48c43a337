"""Rows and values that earlier steps could lose: odd text, bad bytes, late records, many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portico.functions.numbers import lenient_number
from portico.operators.models import converged_kmeans
from portico.operators.ranking import global_row_number


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_numbers_with_columns_outside_the_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(0, 300_000, 1, 16).select((F.xxhash64("id") % 1000).alias("a"), "id", F.repeat(F.lit("x"), 20).alias("extra"))
        got = global_row_number(df, [F.col("a").asc(), F.col("id").desc()])
        assert got.agg(F.count_distinct("row_number"), F.min("row_number"), F.max("row_number"),
                       F.count_distinct("id")).first() == (300_000, 1, 300_000, 300_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_numbers_with_an_exponent(spark):
    df = spark.createDataFrame([("5e-05",), ("1E3",), ("e5",), ("1d",)], "x string")
    assert [r[0] for r in df.select(lenient_number("x")).collect()] == [5e-05, 1000.0, 0.0, 0.0]


def test_kmeans_reports_a_missing_fixed_point(spark):
    df = spark.createDataFrame([([float(i * i % 17), float(i)],) for i in range(60)], "features array<double>")
    with pytest.raises(RuntimeError, match="converge"):
        converged_kmeans(df, "features", 3, max_rounds=0)
