"""The sample that languages are learned from."""

from __future__ import annotations

from portico.llm import language


def test_copies_take_one_place_in_the_sample(spark):
    texts = ["copied words"] * 50 + [f"text {chr(97 + i)}" for i in range(20)]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    learned, = language.fit_languages(docs, docs_per_language=21)
    whole = language.language_automaton("aa", sorted(set(texts)))
    assert learned.scale == whole.scale
