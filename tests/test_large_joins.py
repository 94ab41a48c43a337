"""Exploded rows look small to Spark, but must not be sent whole to every task."""

from __future__ import annotations

from pyspark.sql import functions as F
from portico.operators.funds import PERIODS, rank_flat
from portico.operators.ranking import dense_rank_table


def test_ranks_join_rows_without_broadcast(spark):
    numbers = ["asset_value", "expense_ratio", "credit_rating_AAA", *[f"fund_risk_{m}" for m in (
        "sharpe", "alpha", "mean", "beta", "std_dev")], *[f"{s}_{p}" for s in ("fund_growth", "cat_growth") for p in PERIODS]]
    flat = spark.range(6).select(F.lit("2026-03-01").cast("date").alias("as_of"), F.col("id").cast("string").alias("link"),
                                 F.lit("Low").alias("risk"), *[F.col("id").cast("double").alias(c) for c in numbers])
    ranked = rank_flat(flat, keep=["link"])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and ("[_row#" in line or "value#" in line)]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)
    # growth 10 and risk 1, five falling ranks and three rising ones
    assert {r.link: r.total_rank for r in ranked.collect()} == {str(i): 11 + 5 * (6 - i) + 3 * (i + 1) for i in range(6)}


def test_many_groups_are_ranked_with_one_small_broadcast(spark):
    """Only what ranges carry over is broadcast, neither values nor a table of groups."""
    rows = spark.range(3000).select((F.col("id") % 500).alias("g"), F.floor(F.col("id") / 500).cast("double").alias("v"))
    ranks = dense_rank_table(rows, "v", ["g"], descending=True, buckets=7)
    assert ranks._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 1
    assert {(r.g, r.v): r["rank"] for r in ranks.collect()} == {(g, float(v)): 6 - v for g in range(500) for v in range(6)}
