"""Pipeline stages on tables whose document ids are null or repeated."""

from __future__ import annotations

import random
import string

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(5)

    def prose() -> list[str]:  # made-up words
        return ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(80)]
    base, clean, loaded_twice, unnamed = prose(), prose(), prose(), prose()
    near = [*base[:-1], "changed"]
    texts = [(1, base), (2, near), (2, clean), (3, loaded_twice), (3, loaded_twice), (None, unnamed), (None, unnamed)]
    rows = spark.createDataFrame([(i, " ".join(t), "en") for i, t in texts], "doc_id long, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, rows, "").write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
    found = sorted((r.doc_id or 0, r.text) for r in rows.collect())
    assert found == sorted((i, " ".join(t)) for i, t in [(1, base), (2, clean), (3, loaded_twice), (0, unnamed)])
