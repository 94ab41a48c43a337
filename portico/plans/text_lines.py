"""Word jobs over ``text_lines``: counts, top words, prefix groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.functions.text import split_words
from portico.tables import read_table

TABLE = "text_lines"


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    return lines.select(F.explode(split_words(F.col(col))).alias("word"))


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences per lower-cased word (partial counts combine map-side)."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(read_table(spark, data_dir, TABLE))


_WORDS_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(lower(value), '[ \t\n\r\f\v]+')) AS word FROM text_lines)"""
WORD_COUNT_SQL = _WORDS_SQL + "\nSELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words; ties by word. A top-k, so only k rows per
    partition travel to the final merge."""
    counts = word_counts(read_table(spark, data_dir, TABLE))
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


TOP_WORDS_SQL = _WORDS_SQL + """,
c AS (SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10"""


def words_by_prefix(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Distinct words grouped under their first n characters, sorted."""
    distinct = words(read_table(spark, data_dir, TABLE)).distinct()
    return (distinct.groupBy(F.substring("word", 1, n).alias("prefix"))
            .agg(F.sort_array(F.collect_list("word")).alias("words")))


WORDS_BY_PREFIX_SQL = _WORDS_SQL + """
SELECT substring(word, 1, 10) AS prefix, list_sort(list(DISTINCT word)) AS words
FROM w WHERE word <> '' GROUP BY substring(word, 1, 10)"""
