"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.session import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its smallest one."""
    rows = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        rows = rows.where("b < a")
    low = rows.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = rows.join(low, "a").where("b > a" if larger else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (tied if larger else tied.unionByName(low.select("a", F.col("low").alias("b")))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one ordered type; nulls and loops
    are ignored. Each round ties nodes to smaller ones and writes the edges to the
    checkpoint folder, until every component is a star. A node with very many
    edges is summed up before its edges move.
    """
    edges = checkpointed(edges.select("a", "b").where("a != b").distinct())
    last = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
        last = state
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
