"""Feature preparation for classifiers: skew treatment, scaling, label indexing,
quantile buckets and chi-square selection.

Statistics are computed in a few distributed aggregations over a long
(column, value) form of the data and come back as one small row per feature;
the transformations are native column expressions built from them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.operators.ranking import exact_quantiles

SKEW_LIMIT = 1.0


def long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value double) for every non-null cell of the chosen columns."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                        for c in cols])
    return df.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("value").isNotNull())


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact lower quantiles per column: {column: [q for p in probs]}."""
    rows = exact_quantiles(long_values(df, cols), "value", probs, by=["column"]).collect()
    return {r["column"]: list(r["q"]) for r in rows}


def column_skewness(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    row = df.agg(*[F.skewness(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None or math.isnan(row[c]) else float(row[c])) for c in cols}


@dataclass
class SkewTreatment:
    """Per column: clip to [q1, q99], then log(x+1) for skew > 1 or exp(x) for skew < -1."""

    skew: dict[str, float | None]
    bounds: dict[str, list]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.01, 0.99)) -> "SkewTreatment":
        return cls(column_skewness(df, cols), column_quantiles(df, cols, probs))

    def column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        s = self.skew.get(c)
        if s is None or abs(s) <= SKEW_LIMIT or c not in self.bounds:
            return x.alias(c)
        lo, hi = self.bounds[c]
        # least/greatest skip nulls, so a null must be kept null explicitly
        clipped = F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))
        out = F.log(clipped + 1.0) if s > SKEW_LIMIT else F.exp(clipped)
        return F.when(x.isNotNull(), out).alias(c)

    def apply(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        names = set(cols)
        return df.select(*[self.column(c) if c in names else F.col(c) for c in df.columns])


@dataclass
class MinMax:
    """(x - min) / (max - min), 0.5 for a constant column; optional clamp to [0, 1]."""

    lo: dict[str, float | None]
    hi: dict[str, float | None]
    clamp: bool = False

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], clamp: bool = False) -> "MinMax":
        row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
                     *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
        return cls({c: row[f"lo_{i}"] for i, c in enumerate(cols)},
                   {c: row[f"hi_{i}"] for i, c in enumerate(cols)}, clamp)

    def column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        lo, hi = self.lo.get(c), self.hi.get(c)
        if lo is None or hi is None:
            return x.alias(c)
        out = F.lit(0.5) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        if self.clamp:
            out = F.least(F.greatest(out, F.lit(0.0)), F.lit(1.0))
        return F.when(x.isNotNull(), out).alias(c)

    def apply(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        names = set(cols)
        return df.select(*[self.column(c) if c in names else F.col(c) for c in df.columns])


def frequency_labels(df: DataFrame, col: str) -> DataFrame:
    """(value, label double, count): most frequent value gets 0.0; equal counts
    ordered by the value as text. One row per class."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("count").desc(), F.col(col).cast("string").asc())
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def index_label(df: DataFrame, col: str, mapping: DataFrame, out: str = "label") -> DataFrame:
    m = mapping.select(F.col(col).alias("_value"), F.col("label").alias(out))
    return df.join(F.broadcast(m), df[col] == m["_value"], "inner").drop("_value")


@dataclass
class FeaturePrep:
    """Skew treatment then min-max scaling, fitted on one frame, applied to any."""

    cols: list[str]
    skew: SkewTreatment = field(default=None)
    scale: MinMax = field(default=None)
    clamp: bool = False
    treat_outliers: bool = True

    def fit(self, df: DataFrame) -> "FeaturePrep":
        self.skew = SkewTreatment.fit(df, self.cols) if self.treat_outliers else None
        treated = self.skew.apply(df, self.cols) if self.skew else df
        self.scale = MinMax.fit(treated, self.cols, self.clamp)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        treated = self.skew.apply(df, self.cols) if self.skew else df
        return self.scale.apply(treated, self.cols)


def decile_buckets(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    return column_quantiles(df, cols, [i / 10 for i in range(1, 10)])


def bucket_of(x: Column, bounds: Sequence[float]) -> Column:
    """Number of distinct boundaries strictly below x."""
    uniq = sorted(set(float(b) for b in bounds if b is not None))
    return sum((x > F.lit(b)).cast("int") for b in uniq) if uniq else F.lit(0)


def english_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")
