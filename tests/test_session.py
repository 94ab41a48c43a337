"""Disk held by intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from portico.session import checkpointed


def _shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_checkpointed_frame_holds_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = checkpointed(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert {r["k"]: r["count"] for r in counts.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert spark.range(1000).groupBy("id").count().count() == 1000
    assert _shuffle_files(spark) - before, "frames made afterwards keep theirs, to be read again"
