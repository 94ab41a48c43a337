"""Corpus jobs: each takes a session and a data folder and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm import (decontamination, exact_dedup, language, merkle, packing, personal_data,
                         repeated_passages, simhash, url_filter, whitening)
from portico.session import ensure_checkpoint_dir
from portico.tables import read_table

URL_RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
             url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"),
             url_filter.Rule("block", "com/de/")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    automata = language.fit_languages(docs.where(~held_out))
    return (language.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), automata)
            .select("doc_id", "held_out", "lang_pred", "score"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in packed training sequences of 2048."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "tier", "step_group")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, by house rules or by likeness to ruled URLs."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all places."""
    ensure_checkpoint_dir(spark)
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_passages.remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding, one row per vector and component.

    ``deviation`` is null where it exceeds a long.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened, model)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whitened.select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, and whether the document
    still leads to the root after half of them lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    joined = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    manifest = merkle.dataset_manifest(docs, merkle.record_digest(*fields, "text"), merkle.record_digest(*fields, joined))
    siblings = F.translate("proof", "/*", "")
    return manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                           "folded_root", "verified")


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it is linked with."""
    linked = simhash.link_documents(read_table(spark, data_dir, "documents"))
    return linked.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
