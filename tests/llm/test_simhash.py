"""SimHash links against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from portico.llm import queries, simhash
from portico.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in hashes) > len(hashes))


def plain_components(ids, prints):
    least = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if (prints[i] ^ prints[j]).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprints_and_groups(spark):
    rng = np.random.default_rng(2)
    vocabulary = [f"Wort{i}é" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One", "two words", "three short words", "a b c a b c a b c", " x y"]
    for _ in range(12):
        words = rng.choice(vocabulary, 300).tolist()
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.integers(300)] = "changed"
            texts.append("\n".join(words))
    rows = [(i * 7 % 1009, t, "x") for i, t in enumerate(texts)]
    got = simhash.link_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4))
    got = {r.doc_id: r for r in got.collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    least = plain_components([r[0] for r in rows], prints)
    assert len(set(least.values())) < len(rows) - 10
    for k, (doc_id, _, _) in enumerate(rows):
        assert (got[doc_id].fingerprint % 2**64, got[doc_id].component_id) == (prints[k], least[k])


@pytest.mark.parametrize("block", [7, 1 << 14])
def test_near_fingerprints_in_crowded_buckets(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(40):
            prints.add(int(c) ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)) ^ 1 << int(rng.integers(64)))
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {r.node % 2**64: r.component for r in connected_components(simhash.link_fingerprints(table)).collect()}
    least = plain_components(list(range(len(prints))), prints)
    groups = {}
    for k, p in enumerate(prints):
        groups.setdefault(least[k], set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.link_documents(spark.createDataFrame([], schema)).count() == 0
    got = simhash.link_documents(spark.createDataFrame([(None, "a"), (None, "a"), (5, "b"), (5, "b"), (None, "b")], schema))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got.collect()) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None"), ("None", "None")]


def test_query_writes_sixteen_digits(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, "word " * 9000)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.fingerprint for r in queries.similar_fingerprints(spark, str(tmp_path)).collect()}
    assert got == {1: "0" * 16, 2: f"{plain_fingerprint('word word word'):016x}"}
    assert spark.range(1).select(F.xxhash64(F.lit("word word word"))).first()[0] % 2**64 == plain_fingerprint("word word word")
