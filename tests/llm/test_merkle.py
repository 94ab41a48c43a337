"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from portico.llm import merkle, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """Root of the nodes and, for each, its siblings level by level."""
    siblings = [[] for _ in nodes]
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for i in owners[k]:
                    siblings[i] += [nodes[j] for j in run if j != k]
        owners = [sum((owners[k] for k in run), []) for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_matches_plain_tree(spark, levels):
    rows = [(i, s, None if i % 7 == 0 else f"té\n{i}") for s, n in
            [(None, 1), ("a", 30), ("B", 2), ("é", 9), ("", 10), ("z", 28)] for i in range(n)]
    rows = [(1000 + k, s, t, "x") for k, (_, s, t) in enumerate(rows)] + [(None, "a", "no id", "x"), (1003, "a", "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string").repartition(6)
    received = merkle.record_digest("doc_id", "source", F.translate("text", "\n", ""))
    got = merkle.dataset_manifest(docs, merkle.record_digest("doc_id", "source", "text"), received, levels=levels).collect()
    assert len(got) == len(rows)
    by_leaf = {r.leaf: r for r in got}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r[:3])))
        trees.append((own, *grow([leaf_of(*r[:3]) for r in own])))
    root, above = grow([t[1] for t in trees])
    for (own, subroot, siblings), upper in zip(trees, above):
        for r, path in zip(own, siblings):
            row = by_leaf[leaf_of(*r[:3])]
            assert (row.doc_id, row.subroot, row.root) == (r[0], subroot, root)
            assert row.proof.replace("/", "").replace("*", "") == "".join(path + upper)
            assert merkle.fold_proof(row.leaf, row.proof) == root
            assert row.verified == (r[2] is None or "\n" not in r[2]) == (row.folded_root == root)


def test_small_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    empty = spark.createDataFrame([], schema)
    assert merkle.dataset_manifest(empty, merkle.record_digest("text")).count() == 0
    row = merkle.dataset_manifest(spark.createDataFrame([(1, None, None, None, None)], schema), merkle.record_digest("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("-") and row.proof == "" and row.verified
    twice = merkle.dataset_manifest(spark.createDataFrame([(1, "a", "b", 1, "c")] * 2, schema), merkle.record_digest("text"))
    assert [r.root for r in twice.collect()] == [h(h("1:c") * 2)] * 2


def test_query_finds_what_was_changed(spark, tmp_path):
    rows = [(i, "web", "en", 3, "a\nb" if i % 3 else "ab") for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    root, siblings = grow([leaf_of(*r) for r in rows])
    for r in queries.dataset_manifest(spark, str(tmp_path)).collect():
        changed = crc32(str(r.doc_id).encode()) % 2 == 0 and r.doc_id % 3 > 0
        assert (r.root, r.proof_sha256, r.verified) == (root, h(*siblings[r.doc_id]), not changed)
