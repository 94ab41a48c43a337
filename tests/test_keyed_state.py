"""Versioned tables, and the streams that keep their state in them."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portico.plans import headline_model
from tests.conftest import data_root

SUMS = StructType().add("k", "string").add("n", "long")


def add_up(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def feed(seed=0, n=300):
    """Invented travel records: some late, some repeated, some unreadable."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        value = json.dumps({"pid": str(rng.randrange(20)), "address": f"a{i}", "timeto": None}).encode()
        value = rng.choice([value] * 8 + [b"[1]", b"{\"pid\": null}", b"\xff"])
        if rng.random() > .05:  # the others are lost
            rows.append(("t", i % 2, i // 2, b"k", value, datetime(2026, 3, 1) + timedelta(minutes=rng.randrange(40)), 0))
    return rows + rows[10:40]


def test_stored_model_names_categories_of_new_headlines(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    out = headline_model.headline_category_prediction(spark, folder)
    headlines = spark.read.parquet(f"{folder}/headlines.parquet").select("story_id", "title", "category", "published_at")
    rows = out.join(headlines, "story_id", "full").where("published_at >= timestamp_ntz'2026-03-25'").toPandas()
    assert (rows.predicted_category.isna() == rows.title.isna()).all()
    titled = rows[rows.title.notna()]
    right = 100 * (titled.predicted_category == titled.category).mean()
    assert right >= 100 * titled.category.value_counts(normalize=True).iloc[0] + 20
    old = headlines.where("published_at < timestamp_ntz'2026-03-25'")
    mapping = headline_model.train_category_model(old, str(tmp_path / "m"))
    assert sorted(r.category for r in mapping.collect()) == ["b", "e", "m", "t"]
    odd = spark.createDataFrame([(1, "123 !!"), (2, None), (3, "")], "story_id long, title string")
    got = {r.story_id: r.predicted_category for r in headline_model.predict_category(odd, str(tmp_path / "m")).collect()}
    assert got[2] is None and got[1] == got[3] == old.dropna().groupBy("category").count().orderBy(F.desc("count")).first()[0]
