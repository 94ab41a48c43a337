"""Benchmark decontamination by winnowing.

A text's fingerprints are the smallest k-word hashes of all runs of
neighbouring k-word phrases. Two texts that share a long enough phrase share
the smallest hash inside it, so joining the fingerprints of documents and
benchmark items misses no shared phrase. Only documents with such a hit are
compared word by word with the items.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.llm.texts import bind, fold_case, text_key

WINDOW = 10
# Everything but digits, a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RESULT = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def text_words(text: str | Column) -> Column:
    """Lower-cased words of a text; a null has none."""
    return F.array_remove(F.split(fold_case(text), SEPARATORS), "")


def phrases(words: Column, length: int) -> Column:
    """Every phrase of ``length`` neighbouring words, joined by a space."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda i: F.array_join(F.slice(words, i, length), " "))).otherwise(F.array().cast("array<string>"))


def fingerprints(words: Column, length: int) -> Column:
    """Winnowed hashes: any phrase of ``length`` words contains one of them,
    chosen by the phrase alone."""
    k = (length + 1) // 2
    run = length - k + 1
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - k + 1), lambda i: F.xxhash64(F.slice(words, i, k)))
    smallest = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - run + 1), lambda i: F.array_min(F.slice(h, i, run))))
    return F.when(F.size(words) >= length, F.array_distinct(smallest)).otherwise(F.array().cast("array<bigint>"))


def by_length(words: Column, lengths: Sequence[int], use: Callable[[Column, int], Column]) -> Column:
    """Values of ``use(words, length)`` for every length, each with its length
    and place."""
    def placed(length: int) -> Column:
        return F.transform(use(words, length), lambda value, i: F.struct(
            F.lit(length).alias("length"), i.alias("start"), value.alias("value")))
    return F.flatten(F.array(*[placed(n) for n in lengths]))


def mark_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    A passage is any ``window`` neighbouring words of an item, or the whole
    item if it is shorter. Adds ``n_words``, ``n_hit`` (words inside a
    passage), ``n_items`` (items with a passage here), ``items_sha256`` (of
    their ids, sorted as text and joined by commas) and ``contaminated``;
    columns of ``docs`` with these names are replaced. Null and empty texts have
    no words and are clean; items without words match nothing, repeated items
    count once, and a null item id counts as an empty one.
    """
    known = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                         text_words(item_text).alias("words")).where(F.size("words") > 0)
    known = known.withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # at most ``window`` values
    kept = [c for c in docs.columns if c not in RESULT]
    rows = docs.select(*kept, text_key(text).alias("_key"))
    counted = rows.withColumn("n_words", F.size(text_words(text)).cast("long"))
    texts = rows.select("_key", F.col(text).alias("_text"))

    if not lengths:
        return counted.select(*kept, "n_words", F.lit(0).cast("long").alias("n_hit"),
                              F.lit(0).cast("long").alias("n_items"), F.sha2(F.lit(""), 256).alias("items_sha256"),
                              F.lit(False).alias("contaminated"))

    def item_values(use) -> DataFrame:
        parts = [known.where(F.col("length") == n).select("item", F.explode(use(F.col("words"), n)).alias("value"))
                 .select("item", F.lit(n).alias("length"), "value") for n in lengths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.distinct()

    marks = item_values(fingerprints).select("length", "value").distinct()
    found = (texts.select("_key", F.explode(bind(text_words("_text"), lambda w: by_length(w, lengths, fingerprints))).alias("f"))
             .select("_key", "f.length", "f.value").join(marks, ["length", "value"], "left_semi")
             .select("_key").distinct())
    suspects = texts.join(found, "_key", "left_semi").dropDuplicates(["_key"])
    places = (suspects.select("_key", F.explode(bind(text_words("_text"), lambda w: by_length(w, lengths, phrases))).alias("at"))
              .select("_key", "at.length", "at.start", "at.value"))
    hits = (places.join(item_values(phrases), ["length", "value"]).groupBy("_key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
        s["start"], s["start"] + s["length"] - 1))))
    hits = hits.select("_key", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    return counted.join(hits, "_key", "left").select(
        *kept, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))
