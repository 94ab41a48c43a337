"""Column profiles computed in one aggregation pass each.

Every profile is a single ``agg`` over all requested columns (partial
aggregation on the map side), then reshaped to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _no_nan(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def _long(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min, max per column (nulls ignored)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    return _long(row, [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                                F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                       for i, c in enumerate(cols)])


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage for each column that has nulls."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    out = _long(row, [F.struct(F.lit(c).alias("column"), F.col(f"z{i}").alias("nulls"),
                               (F.lit(100.0) * F.col(f"z{i}") / F.col("_n")).alias("percent"))
                      for i, c in enumerate(cols)])
    return out.where(F.col("nulls") > 0)


def skewness_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness m3 / m2^1.5 per column (null when constant or empty)."""
    row = df.agg(*[F.skewness(F.col(c).cast("double")).alias(f"k{i}") for i, c in enumerate(cols)])
    return _long(row, [F.struct(F.lit(c).alias("column"),
                                F.when(~F.isnan(F.col(f"k{i}")), F.col(f"k{i}")).alias("skewness"))
                       for i, c in enumerate(cols)])


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """``(column, p, value)`` from one ``percentile_approx`` pass over all columns."""
    accuracy = int(round(1.0 / relative_error))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"q{i}")
                   for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("p"),
                        F.col(f"q{i}")[j].alias("value"))
               for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return _long(row, entries)


def correlation_long(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Pearson correlation per ordered pair over rows where both are present
    (not null, not NaN); null with fewer than two rows or a constant side."""
    names = list(measures)
    base = df.select(*[_no_nan(c).alias(n) for n, c in measures.items()])
    aggs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            b = names[j]
            aggs.append(F.corr(a, b).alias(f"c{i}_{j}"))
    row = base.agg(*aggs)
    entries = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            r = F.col(f"c{lo}_{hi}")
            r = F.when(~F.isnan(r), r)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
    return _long(row, entries)


def negative_value_check(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """Smallest non-null, non-NaN value over all columns and whether it is < 0."""
    row = df.agg(*[F.min(_no_nan(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    low = F.least(*[F.col(f"m{i}") for i in range(len(cols))]) if len(cols) > 1 else F.col("m0")
    return row.select(low.alias("min_value")).select("min_value", (F.col("min_value") < 0).alias("has_negative"))


def count_distinct(df: DataFrame, col: str, include_null: bool = False) -> DataFrame:
    """Exact number of distinct values; with ``include_null`` a null counts as
    one more value (as ``distinct().count()`` does)."""
    n = F.count_distinct(col)
    if include_null:
        n = n + F.max(F.col(col).isNull().cast("int"))
    return df.agg(n.cast("long").alias("distinct"))
