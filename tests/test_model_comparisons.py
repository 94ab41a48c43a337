"""Held-out accuracy of the classifier comparisons (the slowest tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from portico.operators import models as M
from portico.plans import passengers
from portico.tables import read_table


def _majority_percent(df, label: str) -> float:
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return 100.0 * max(counts) / sum(counts)


def test_survival_prediction(spark, sf001):
    rows = {r.model: r for r in passengers.survival_prediction(spark, sf001).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    for r in rows.values():
        assert 0 <= r.accuracy <= 1 and 0.65 <= r.auc <= 1
    df = read_table(spark, sf001, "passengers")
    share = df.agg(F.avg("survived")).first()[0]
    assert all(r.accuracy >= max(share, 1 - share) for r in rows.values())


def test_kmeans_leaves_few_rounds_to_slow_expressions(spark, monkeypatch):
    """Made-up points without clusters, on which k-means needs many rounds."""
    rounds, nearest = [], M.nearest_centre
    monkeypatch.setattr(M, "nearest_centre", lambda *a: rounds.append(1) or nearest(*a))
    points = spark.range(20000).select(F.array(*[F.rand(i) for i in range(8)]).alias("features"))
    M.converged_kmeans(points, "features", 3)
    assert len(rounds) <= 4
