"""Who was exposed to one traveller through shared addresses, and when first.

Everyone at an address while somebody exposed is there is exposed, and from then
on so is everyone who comes before the address is empty again. So people need
not be compared in pairs: exposure passes from a person to the unbroken
gathering that a stay of theirs belongs to, and from there to its other stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.operators.intervals import merge_intervals
from portico.session import scratch_path


def trace_exposure(stays: DataFrame, pid: str) -> DataFrame:
    """``pid`` and ``exposed_at`` of everyone exposed, the given person included.

    ``stays``: (pid, address, start, end), none of them null and each with its end,
    which it doesn't cover, after its start. The given person is exposed from their
    first stay on; without any, nobody is. Each round passes on only what became
    earlier in the one before, and rounds go on until nothing does. Their tables
    are written to the shared folder, so that Spark knows their size and sends
    small ones to all tasks.
    """
    spark = stays.sparkSession
    folder = scratch_path(spark, "exposure")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = stored(merge_intervals(stays, ["address"], "start", "end", "gathering"), "stays")
    known = changed = stored(members.where(F.col("pid") == pid).groupBy("pid").agg(F.min("start").alias("exposed_at")), "round-0")
    gathering, rounds = ["address", "gathering"], 0
    while not changed.isEmpty():
        rounds += 1

        def first_instant(exposed: DataFrame, on: list[str], to: list[str]) -> DataFrame:
            """Earliest time at which exposure passes to a stay, by ``to``."""
            at = F.greatest("start", "exposed_at")
            return (members.join(exposed, on).where(at < F.col("end")).groupBy(*to).agg(F.min(at).alias("exposed_at")))

        reached = first_instant(first_instant(changed, ["pid"], gathering), gathering, ["pid"])
        both = known.withColumnRenamed("exposed_at", "before").join(reached, "pid", "full")
        earlier = F.coalesce(F.col("exposed_at") < F.col("before"), F.col("before").isNull())
        merged = stored(both.select("pid", F.least("exposed_at", "before").alias("exposed_at"), earlier.alias("earlier")),
                        f"round-{rounds}")
        known, changed = merged.drop("earlier"), merged.where("earlier").drop("earlier")
    return known
