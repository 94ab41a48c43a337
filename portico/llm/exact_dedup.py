"""Exact duplicates by progressive refinement.

Rows are grouped by length, then by a hash of their first characters, and only
texts that still share a group are compared by a hash of the whole text. Each
step keeps just the keys that occur more than once, counted before they are
shuffled, so a group with a large share of all rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.llm.texts import fold_case

PREFIX_CHARS = 200


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the case-folded text, in lower-case hexadecimal digits."""
    return F.sha2(fold_case(text), 256)


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text that occurs more than once: its digest, the largest id
    that has it and the number of rows that do.

    Null ids lose against any other; a group of null ids only has a null
    ``keep_id``. Repeated rows count as often as they occur.
    """
    value = fold_case(text)
    keyed = docs.select(F.col(doc_id).alias("_id"), F.octet_length(value).alias("_length"),
                        F.xxhash64(F.substring(value, 1, PREFIX_CHARS)).alias("_prefix"), F.col(text).alias("_text"))

    def repeated(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)

    lengths = repeated(keyed, "_length")
    prefixes = repeated(keyed.join(lengths, "_length", "left_semi"), "_length", "_prefix")
    return (keyed.join(prefixes, ["_length", "_prefix"], "left_semi")
            .groupBy(text_digest("_text").alias("digest"))
            .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    The row with the largest id of equal texts is kept. Rows that repeat that
    id as well as the text all count as kept; with an id of its own for every row
    (a struct will do), exactly one row per text is.
    Columns of ``docs`` with these names are replaced.
    """
    names = ("text_sha256", "keep_id", "group_size", "kept")
    groups = duplicate_groups(docs, doc_id, text).withColumnRenamed("digest", "text_sha256")
    rows = docs.select(*[F.col(c) for c in docs.columns if c not in names], text_digest(text).alias("text_sha256"))
    marked = rows.join(groups, "text_sha256", "left")
    single = F.col("group_size").isNull()
    return marked.select(
        *[c for c in docs.columns if c not in names], "text_sha256",
        F.when(single, F.col(doc_id)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | F.col(doc_id).eqNullSafe(F.col("keep_id"))).alias("kept"))
