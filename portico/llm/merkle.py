"""Merkle manifest of a dataset: a digest per row, a tree per source, one root.

Rows of a source are leaves in a fixed order. Every ``FAN`` neighbours become one
node until one is left, the source's subroot; the subroots become one root in the
same way. Trees are cut into superblocks of ``FAN ** levels`` leaves:

1. Each superblock is folded to its top node, one small row.
2. The tops are leaves of a smaller tree, handled by the same steps, which gives
   the nodes that the proofs of a superblock need from outside it.
3. Leaves and these outer nodes are cogrouped by superblock; one pass over a
   group finishes its levels, joins the proofs and folds the leaves received.

A group never holds more than one superblock, however large a source is.

A proof is text: one part per level from leaf to root, parted by ``/``, that
lists the digests of a run in order with ``*`` for the node itself. Replacing
``*`` by the digest so far and hashing, part by part, leads to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.operators.ranking import global_row_number
from portico.session import ensure_checkpoint_dir

FAN = 3
LEVELS = 7
DIGITS = 64  # of a digest
PATHS = "tree long, place long, proof string, root string"
MANIFEST = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values in lower-case hexadecimal digits. A value counts
    as its length in bytes, a colon and its text; a null as a hyphen."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold_proof(leaf: str, proof: str) -> str:
    """Root that a leaf and its proof lead to; an empty proof leads to the leaf."""
    for part in proof.split("/") if proof else ():
        leaf = digest(part.replace("*", leaf))
    return leaf


def fold_levels(nodes: list[str], total: int, levels: int) -> tuple[list[list[str]], str]:
    """Joined digests of the runs of each level of a superblock, and its top node.

    ``total`` is the size of the whole tree, which ends below ``levels`` if small.
    """
    below = []
    while total > 1 and len(below) < levels:
        below.append(["".join(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)])
        nodes, total = [digest(run) for run in below[-1]], -(-total // FAN)
    return below, nodes[0]


def block_proofs(nodes: list[str], total: int, outer: str, levels: int) -> list[str]:
    """Proof of every node of a superblock; ``outer`` is the proof of its top."""
    proofs = [outer]
    for runs in reversed(fold_levels(nodes, total, levels)[0]):
        below = []
        for run, proof in zip(runs, proofs):
            tail = f"/{proof}" if proof else ""
            below += [f"{run[:i]}*{run[i + DIGITS:]}{tail}" for i in range(0, len(run), DIGITS)]
        proofs = below
    return proofs


def _block(size: int) -> Column:
    return F.floor(F.col("place") / size).alias("block")


def _block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """Top node of every superblock, as a node of the tree of tops."""
    size = FAN**levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        total = int(rows["total"].iloc[0])
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": rows["place"].iloc[:1] // size,
                             "total": -(-total // size), "node": fold_levels(rows["node"].tolist(), total, levels)[1]})

    return nodes.groupBy("tree", _block(size)).applyInPandas(top, "tree long, place long, total long, node string")


def _paths(nodes: DataFrame, most: int, levels: int) -> DataFrame:
    """Proof and root of every node; no tree has more than ``most`` nodes."""
    if most <= 1:
        return nodes.select("tree", "place", F.lit("").alias("proof"), F.col("node").alias("root"))
    outer = _paths(_block_tops(nodes, levels), -(-most // FAN**levels), levels)

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        proofs = block_proofs(rows["node"].tolist(), int(rows["total"].iloc[0]), outer["proof"].iloc[0], levels)
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "proof": proofs, "root": outer["root"].iloc[0]})

    return nodes.groupBy("tree", _block(FAN**levels)).cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, PATHS)


def dataset_manifest(docs: DataFrame, leaf: Column, received: Column | None = None, doc_id: str = "doc_id",
                     source: str = "source", levels: int = LEVELS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and
    ``verified`` of every row of ``docs``.

    ``leaf`` is the digest of a row as recorded, ``received`` that of the row as it
    arrived (default: the same). ``folded_root`` is where the received leaf leads
    by the recorded proof; the row is ``verified`` if that is the root. Leaves of a
    source are ordered by id, a null id first, rows with one id by their leaf;
    sources by their UTF-8 bytes, a null source first. Repeated rows are leaves of
    their own. An empty table has an empty manifest. Other columns are not used.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaves = docs.select(F.col(source).alias("source"), F.col(doc_id).cast("long").alias("doc_id"), leaf.alias("node"),
                         (leaf if received is None else received).alias("received")).checkpoint()
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "node", "received")]
    numbered = global_row_number(leaves, order, "row")
    # a source's tree is named by the number of its first row, which keeps the order of sources
    trees = numbered.groupBy("source").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("total")).checkpoint()
    nodes = (numbered.alias("n").join(trees.alias("t"), F.col("n.source").eqNullSafe(F.col("t.source")))
             .select("tree", (F.col("row") - F.col("tree")).alias("place"), "total", "node", "doc_id", "received"))
    sources, most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("total"), F.lit(0))).first()

    tops = _block_tops(nodes.select("tree", "place", "total", "node"), levels).checkpoint()
    inner = _paths(tops, -(-most // FAN**levels), levels).checkpoint()
    subroots = global_row_number(inner.where("place = 0").select("tree", F.col("root").alias("node")), [F.col("tree")], "row")
    upper = _paths(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("row") - 1).alias("place"),
                                   F.lit(sources).cast("long").alias("total"), "node"), sources, levels)
    named = upper.join(subroots.select((F.col("row") - 1).alias("place"), F.col("tree").alias("source_tree"),
                                       F.col("node").alias("subroot")), "place")
    outer = inner.withColumnRenamed("root", "_").join(
        named.select(F.col("source_tree").alias("tree"), F.col("proof").alias("above"), "subroot", "root"), "tree").select(
        "tree", "place", F.concat_ws("/", F.nullif("proof", F.lit("")), F.nullif("above", F.lit(""))).alias("proof"),
        "subroot", "root")

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        subroot, root, above = (outer[c].iloc[0] for c in ("subroot", "root", "proof"))
        proofs = block_proofs(rows["node"].tolist(), int(rows["total"].iloc[0]), above, levels)
        folded = [fold_proof(leaf, proof) for leaf, proof in zip(rows["received"], proofs)]
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "leaf": rows["node"], "subroot": subroot,
                             "root": root, "proof": proofs, "folded_root": folded,
                             "verified": [f == root for f in folded]})

    return nodes.groupBy("tree", _block(FAN**levels)).cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, MANIFEST)
