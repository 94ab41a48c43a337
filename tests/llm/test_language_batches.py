"""A text's language does not depend on the texts around it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from portico.llm import language
from tests.conftest import data_root


@pytest.fixture(scope="module")
def labelled(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    return docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2).cache()


def short_texts(labelled, words=6):
    rows = labelled.where("held_out and lang is not null and size(split(text, ' ')) > 30").orderBy("doc_id").limit(300).collect()
    return [(r.doc_id, " ".join(r.text.split(" ")[10:10 + words]), r.lang) for r in rows]


def test_same_alone_and_in_any_batch(spark, labelled):
    # long runs of digits and signs in one language's sample would swallow ill-chosen filling
    digits = spark.createDataFrame([(-k, "7 0 = 3; " * 90 + f"xyz {k}", "zz") for k in range(1, 30)], "doc_id long, text string, lang string")
    automata = language.fit_languages(labelled.where("not held_out").select("doc_id", "text", "lang").unionByName(digits))
    short = short_texts(labelled)
    alone = {}
    tables = [a.table() for a in sorted(automata, key=lambda a: a.language)]
    scales = [a.scale for a in sorted(automata, key=lambda a: a.language)]
    for doc_id, text, _ in short:
        alone[doc_id] = language.cross_entropies(tables, scales, language.pa.array([text]))[0]
    together = language.cross_entropies(tables, scales, language.pa.array([t for _, t, _ in short] + ["long text " * 5000]))
    assert np.array_equal(np.array(list(alone.values())), together[:-1])

    company = [(-1, "una frase larga " * 4000, None), (-2, "", None), (-3, None, None)]
    results = []
    for rows, parts in ((short, 7), (short + company, 1), (company + short[::-1], 3)):
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(parts)
        out = language.predict_language(df, automata).where("doc_id >= 0").collect()
        results.append({r.doc_id: (r.lang_pred, r.score) for r in out})
    assert results[0] == results[1] == results[2]
    right = np.mean([results[0][i][0] == lang for i, _, lang in short])
    assert right > 0.9, right
