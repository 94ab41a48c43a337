"""Running totals and merged intervals without gathering a group in one task.

Rows are sorted across the cluster by group and order, so that a large group
spans several partitions. Windows run inside a partition; what the partitions
before it hold of the same group, one row each, is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portico.session import ensure_checkpoint_dir

PART = "_part"


def sorted_parts(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` in order, with the number of the partition that each row is in."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.orderBy(*by, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def with_running(parts: DataFrame, by: Sequence[str], order: Sequence[str], name: str, value: Column,
                 total: str = "max", before_row: bool = False) -> DataFrame:
    """Rows of ``sorted_parts`` with ``name``: the running maximum (or ``sum``) of
    ``value`` in the group, up to the row and its ties or, with ``before_row``, up to
    the row before. The ``by`` columns must not be null."""
    keys = [PART, *by]
    add = getattr(F, total)
    window = Window.partitionBy(*keys).orderBy(*order)
    window = (window.rowsBetween(Window.unboundedPreceding, -1) if before_row
              else window.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = parts.withColumn(name, add(value).over(window))
    before = parts.groupBy(*keys).agg(add(value).alias("_own")).withColumn("_before", add("_own").over(
        Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))).drop("_own")
    here, earlier = F.col(name), F.col("_before")
    joined = F.greatest(here, earlier) if total == "max" else F.coalesce(here + earlier, here, earlier)
    return rows.join(before, keys).withColumn(name, joined).drop("_before")


def merge_intervals(stays: DataFrame, by: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """``stays`` with ``name``: the start of the unbroken time that each one belongs to.

    Within a group, intervals that share an instant belong together, directly or
    through others. Ends are exclusive, so intervals that only touch are apart.
    """
    parts = sorted_parts(stays, by, [start, end])
    reached = with_running(parts, by, [start, end], "_reached", F.col(end), before_row=True)
    opens = F.when(F.col("_reached").isNull() | (F.col(start) >= F.col("_reached")), F.col(start))
    return with_running(reached, by, [start, end], name, opens).drop("_reached", PART)


def peaks(stays: DataFrame, place: str, who: str, start: str, end: str) -> DataFrame:
    """Per place: the greatest number of different ``who`` there at once (``most``),
    the first instant with that number (``peak_from``) and the first one after it
    with fewer (``peak_to``)."""
    own = merge_intervals(stays.select(place, who, start, end), [place, who], start, end, "_from").groupBy(
        place, who, "_from").agg(F.max(end).alias("_to"))
    steps = F.array(*[F.struct(F.col(at).alias("at"), F.lit(step).alias("step")) for at, step in (("_from", 1), ("_to", -1))])
    changes = (own.select(place, F.explode(steps).alias("s")).groupBy(place, F.col("s.at").alias("at"))
               .agg(F.sum("s.step").alias("step")).where("step != 0"))
    present = with_running(sorted_parts(changes, [place], ["at"]), [place], ["at"], "present", F.col("step"), total="sum")
    # a change always alters the number, so the greatest is reached anew at each instant that has it
    most = present.groupBy(place).agg(F.max("present").alias("most"))
    first = (present.join(most, place).where("present = most").groupBy(place, "most").agg(F.min("at").alias("peak_from")))
    after = (F.col("at") > F.col("peak_from")) & (F.col("present") < F.col("most"))
    return present.join(first, place).where(after).groupBy(place, "most", "peak_from").agg(F.min("at").alias("peak_to"))
