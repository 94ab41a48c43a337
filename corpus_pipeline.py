"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept, written as Parquet in between,
so a lost executor or a rerun starts from the last written table. The first
stage gives every row a ``row_id``, by which later stages tell rows apart even
where document ids are null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm import decontamination, exact_dedup, jaccard_join, language, packing
from portico.session import ensure_checkpoint_dir, scratch_path
from portico.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that could be told; the labelled ones teach it."""
    found = language.predict_language(docs, language.fit_languages(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        *[c for c in docs.columns if c != "row_id"], F.monotonically_increasing_id().alias("row_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of equal texts: the largest id, then the largest row id."""
    rows = docs.withColumn("_order", F.struct("doc_id", "row_id"))
    return exact_dedup.mark_duplicates(rows, "_order").where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of linked documents: the smallest id, then the smallest row id."""
    ensure_checkpoint_dir(spark)
    groups = (jaccard_join.link_documents(docs.select(F.col("row_id").alias("doc_id"), "text")).where("n_links > 0")
              .select(F.col("doc_id").alias("row_id"), "component_id"))
    linked = groups.join(docs.select("row_id", "doc_id"), "row_id")
    first = linked.groupBy("component_id").agg(
        F.min_by("row_id", F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("row_id"))
    dropped = groups.select("row_id").join(first, "row_id", "left_anti")
    return docs.join(dropped, "row_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    marked = decontamination.mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
