"""Ranks computed without gathering a whole group in one task.

A window such as ``dense_rank().over(Window.orderBy(v))`` moves every row to a
single partition. Here the distinct values of all groups are cut by Spark into
ranges of group and value, ranked inside each range, and shifted by the sizes of
the ranges before it that hold the same group. A hot group spreads over many
tasks, many small groups share a few, and no step needs a row to look at more
than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portico.session import checkpointed


def _on(cols: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of ``cols`` between two aliased frames."""
    conds = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a & b, conds)


def _running_total(rows: DataFrame, by: Sequence[str], order: Column, amount: Column, total: str,
                   ranges: int | None = None) -> DataFrame:
    """``rows`` with the sum of ``amount`` over their group up to and including each.

    Rows are cut into ranges of group and order (``ranges`` of them, or as many as
    suit the data) and checkpointed, since a second cut could fall elsewhere. Only a
    range's first group can have begun in an earlier one, so the table of what is
    carried over has at most one row per range, whatever the number of groups.
    """
    cut = [F.col(c) for c in by] + [order]
    ranged = checkpointed(rows.repartitionByRange(*([ranges] if ranges else []), *cut)).withColumn("_bucket", F.spark_partition_id())
    inside = Window.partitionBy("_bucket", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_bucket", *by).agg(F.sum(amount).alias("_sum"))
               .withColumn("_carried", F.sum("_sum").over(before)).where("_carried is not null"))
    l, c = ranged.withColumn("_inside", F.sum(amount).over(inside)).alias("l"), F.broadcast(carried).alias("c")
    return l.join(c, _on(["_bucket", *by], "l", "c"), "left").select(
        *[F.col(f"l.{n}").alias(n) for n in rows.columns],
        (F.col("l._inside") + F.coalesce("c._carried", F.lit(0))).alias(total))


def dense_rank_table(values: DataFrame, value: str, by: Sequence[str] = (),
                     descending: bool = False, rank_col: str = "rank",
                     buckets: int | None = None) -> DataFrame:
    """Dense rank of each distinct non-null ``value`` within its ``by`` group.

    Returns one row per distinct (by..., value) with ``rank_col`` (int). ``buckets``
    is the number of ranges that the values are cut into.
    """
    by = list(by)
    distinct = values.select(*by, value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    return _running_total(distinct, by, order, F.lit(1), rank_col, buckets).withColumn(rank_col, F.col(rank_col).cast("int"))


def with_dense_rank(df: DataFrame, value: str, by: Sequence[str] = (), descending: bool = False,
                    rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """``df`` with the dense rank of ``value`` inside ``by`` added; null values rank null."""
    by = list(by)
    ranks = dense_rank_table(df, value, by, descending, rank_col, buckets)
    keys = by + [value]
    d, r = df.alias("d"), ranks.alias("r")
    return d.join(r, _on(keys, "d", "r"), "left").select("d.*", F.col(f"r.{rank_col}"))


def cumulative_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                      buckets: int | None = None) -> DataFrame:
    """Per distinct non-null value: its row count ``n`` and ``cum``, the number
    of rows at or below it within ``by`` (ascending). Cut into ranges like the ranks."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("n")))
    return _running_total(counts, list(by), F.col(value).asc(), F.col("n"), "cum", buckets)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact lower quantiles: for each p, the smallest value with at least
    ceil(p*N) non-null values at or below it. One row per group with column
    ``q`` holding the quantiles in ``probs`` order (nulls for an empty group)."""
    by = list(by)
    cum = cumulative_counts(df, value, by)
    totals = cum.groupBy(*by).agg(F.sum("n").alias("_total"))
    if by:
        withn = cum.join(totals, on=by)
    else:
        withn = cum.crossJoin(totals)
    # ceil(p * N) in decimal arithmetic, so 0.1 * 30 is exactly 3
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.lit(str(p)).cast("decimal(12,8)") * F.col("_total")),
                         F.col(value)))
            .alias(f"_q{i}") for i, p in enumerate(probs)]
    return withn.groupBy(*by).agg(*aggs).select(
        *by, F.array(*[F.col(f"_q{i}") for i in range(len(probs))]).alias("q"))


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "row_number") -> DataFrame:
    """Row numbers 1..n (long) in a total order; rows that tie must be alike.

    The frame is range-partitioned and sorted by Spark (balanced by sampled
    boundaries of the whole key, so ties on leading keys are split too) and
    checkpointed, since a second sort could cut it elsewhere. A row's number is
    its place in its partition plus the sizes of the partitions before it, a
    table with one row per partition.
    """
    place = F.monotonically_increasing_id()  # partition number, then 33 bits of place
    placed = checkpointed(df.orderBy(*order)).withColumn("_place", place)
    local = placed.select(*df.columns, F.shiftright("_place", 33).alias("_pid"),
                          F.col("_place").bitwiseAND((1 << 33) - 1).alias("_local"))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_offset") + F.col("_local") + 1).alias(rank_col)))
