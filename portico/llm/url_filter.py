"""URL filtering: explicit rules first, a learned judge for the rest.

The judge is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table of URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
GRAMS = (3, 4)
LABELLED_URLS = 20_000


class Rule(NamedTuple):
    """``place`` is a host and the start of a path; it covers all subdomains."""

    verdict: str
    place: str


def url_host(url: str | Column) -> Column:
    """Host between the first ``://`` and the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Path after the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: str, path: str, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers a URL, the first listed of equal length, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.place)):
        domain, slash, rest = rule.place.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) & F.startswith(
            F.col(path), F.lit(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.place).alias("rule"))).otherwise(found)
    return found


def url_grams(host: str = "host", path: str = "path") -> Column:
    """Character n-grams of host and path, told apart by a first letter and with
    their ends marked."""
    def grams(mark: str, value: Column, n: int) -> Column:
        padded = F.concat(F.lit("^"), value, F.lit("$"))
        return F.when(F.length(value) >= n - 2, F.transform(
            F.sequence(F.lit(1), F.length(value) + 3 - n),
            lambda i: F.concat(F.lit(mark), F.substring(padded, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.array(*[grams(m, F.col(c), n) for m, c in (("h", host), ("p", path)) for n in GRAMS]))


def fit_url_judge(labelled: DataFrame, max_rows: int = LABELLED_URLS):
    """Judge learned from ``host``, ``path`` and ``allowed`` (boolean) rows.

    At most ``max_rows`` distinct rows are used, those with the smallest hashes.
    Without any labelled row there is no judge (None).
    """
    rows = (labelled.select("host", "path", F.col("allowed").cast("double").alias("label")).dropna().distinct()
            .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows)
            .withColumn("grams", url_grams()).cache())
    try:
        if rows.isEmpty():
            return None
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(maxIter=30, regParam=0.01, predictionCol="allowed", rawPredictionCol="_raw",
                               probabilityCol="_probability")]).fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", labelled: DataFrame | None = None,
               otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule decides. Other URLs are judged by a model of the
    labelled URLs (columns ``host``, ``path``, ``allowed``); by default those are
    the URLs of ``pages`` that a rule decides. ``otherwise`` holds when there is
    nothing to learn from. A null URL, or one without ``://``, has an empty host
    and path and is judged as such. Columns of ``pages`` with these names are
    replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = parts.withColumn("_rule", matched_rule("host", "path", rules))
    if labelled is None:
        labelled = ruled.where("_rule is not null").select("host", "path", (F.col("_rule.verdict") == "allow").alias("allowed"))
    judge = fit_url_judge(labelled)
    if judge is None:
        judged, learned = ruled, F.lit(otherwise)
    else:
        judged = judge.transform(ruled.withColumn("grams", url_grams()))
        learned = F.when(F.col("allowed") == 1, "allow").otherwise("block")
    return judged.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"))
