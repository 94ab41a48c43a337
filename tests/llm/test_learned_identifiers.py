"""Personal data that only its context gives away; all numbers are made up for the test."""

from __future__ import annotations

from portico.llm import personal_data


def test_phone_numbers_without_a_plus_are_learned(spark):
    new = ["030-1234567", "030 123 4567", "(030) 123 45 67", "0301234567"]
    known = [f"call me, phone: +49 30 {5550000 + 37 * i} or write" for i in range(40)]
    other = [f"the order: {7700000 + 13 * i} is sent" for i in range(40)]
    texts = known + other + [f"call me, phone: {number}. Thanks" for number in new]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    for i, number in enumerate(new, 80):
        assert found[i].base_spans == []
        assert [(s.kind, texts[i][s.start:s.end]) for s in found[i].spans] == [("phone", number)]
    assert all(found[i].spans == found[i].base_spans for i in range(80))


def test_contexts_find_hidden_numbers_again(spark):
    """All phone numbers follow the same word; every address follows a word of its own."""
    texts = [f"phone: +49 30 {5550000 + 37 * i} or write" for i in range(60)]
    texts += [f"w{chr(97 + i % 26)}{chr(97 + i // 26)} user{i}@mail.example" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.kind: (r.hidden, r.found) for r in personal_data.found_again(rows).collect()}
    assert 0 < found["phone"][0] == found["phone"][1] and found["email"][0] > 0 == found["email"][1]


def test_trust_spreads_until_scores_settle(spark):
    """Each context is trusted only once the three unknown values it shares with the one before are known."""
    rows = [(f"c{c}", 100 * c + v, "phone") for c in range(6) for v in range(20)]
    rows += [(f"c{c}", 1000 + 3 * c + v, None) for c in range(6) for v in range(-3 if c else 0, 3)]
    tokens = spark.createDataFrame(rows, "context string, value long, kind string")
    assert {r.context for r in personal_data.trusted_contexts(tokens).collect()} == {f"c{c}" for c in range(6)}
