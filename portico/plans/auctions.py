"""Auction bid jobs over ``auction_bids``: SQL over a view, set operations, maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.tables import read_table

TABLE = "auction_bids"
NUMERIC = ["bid", "bidtime", "bidderrate", "openbid", "price"]


def _bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Final price per item and auction with a printable label (Spark SQL over the view).
AUCTION_PRICE_LABELS_SPARK_SQL = """
SELECT item, auctionid, max(price) AS price,
       concat('Auction ID- ', coalesce(CAST(auctionid AS STRING), 'None')) AS label
FROM auctions GROUP BY item, auctionid"""

# Per item: auctions, bids, highest bid and price (Spark SQL over the view).
AUCTION_ITEM_SUMMARY_SPARK_SQL = """
SELECT item, count(DISTINCT auctionid) AS auctions, count(*) AS bids,
       max(bid) AS max_bid, max(price) AS max_price
FROM auctions GROUP BY item"""


def auction_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_over_views(spark, AUCTION_PRICE_LABELS_SPARK_SQL, auctions=_bids(spark, data_dir))


def auction_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_over_views(spark, AUCTION_ITEM_SUMMARY_SPARK_SQL, auctions=_bids(spark, data_dir))


# The same statements in DuckDB over the table itself.
AUCTION_PRICE_LABELS_SQL = AUCTION_PRICE_LABELS_SPARK_SQL.replace("FROM auctions", "FROM auction_bids") \
    .replace("STRING", "VARCHAR")
AUCTION_ITEM_SUMMARY_SQL = AUCTION_ITEM_SUMMARY_SPARK_SQL.replace("FROM auctions", "FROM auction_bids")


def auction_bid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each bid amount occurs in each auction."""
    return _bids(spark, data_dir).groupBy("auctionid", "bid").agg(F.count(F.lit(1)).alias("bids"))


AUCTION_BID_COUNTS_SQL = "SELECT auctionid, bid, count(*) AS bids FROM auction_bids GROUP BY auctionid, bid"


def high_price_auctions(spark: SparkSession, data_dir: str, threshold: float = 100.0) -> DataFrame:
    """Bid rows of auctions whose final price exceeded the threshold."""
    return _bids(spark, data_dir).where(F.col("price") > threshold)


HIGH_PRICE_AUCTIONS_SQL = "SELECT * FROM auction_bids WHERE price > 100"


def auction_max_by_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum of every numeric column per auction."""
    return _bids(spark, data_dir).groupBy("auctionid").agg(
        *[F.max(c).alias(f"max_{c}") for c in NUMERIC])


AUCTION_MAX_BY_AUCTION_SQL = "SELECT auctionid, " + ", ".join(
    f"max({c}) AS max_{c}" for c in NUMERIC) + " FROM auction_bids GROUP BY auctionid"


def auction_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct auctions and bidders, with and without null as a value."""
    return _bids(spark, data_dir).agg(
        F.count_distinct("auctionid").alias("auctions"),
        F.count_distinct("bidder").alias("bidders"),
        (F.count_distinct("bidder") + F.max(F.col("bidder").isNull().cast("int"))).cast("long")
        .alias("bidders_with_null"))


AUCTION_DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT auctionid) AS auctions, count(DISTINCT bidder) AS bidders,
       count(DISTINCT bidder) + max(CASE WHEN bidder IS NULL THEN 1 ELSE 0 END) AS bidders_with_null
FROM auction_bids"""


def _bidders(bids: DataFrame, item: str) -> DataFrame:
    return bids.where(F.col("item") == item).select("bidder")


def bidders_common_to_items(spark: SparkSession, data_dir: str, item_a: str = "mechanical watch",
                            item_b: str = "vintage camera") -> DataFrame:
    """Distinct bidders of both items (set intersection; null equals null)."""
    bids = _bids(spark, data_dir)
    return _bidders(bids, item_a).intersect(_bidders(bids, item_b))


def bidders_only_in_item(spark: SparkSession, data_dir: str, item_a: str = "mechanical watch",
                         item_b: str = "vintage camera") -> DataFrame:
    """Distinct bidders of item_a who never bid on item_b (set difference)."""
    bids = _bids(spark, data_dir)
    return _bidders(bids, item_a).subtract(_bidders(bids, item_b))


BIDDERS_COMMON_TO_ITEMS_SQL = """
SELECT bidder FROM auction_bids WHERE item = 'mechanical watch'
INTERSECT SELECT bidder FROM auction_bids WHERE item = 'vintage camera'"""
BIDDERS_ONLY_IN_ITEM_SQL = """
SELECT bidder FROM auction_bids WHERE item = 'mechanical watch'
EXCEPT SELECT bidder FROM auction_bids WHERE item = 'vintage camera'"""


def bid_amounts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening bids and placed bids stacked by position, duplicates kept."""
    bids = _bids(spark, data_dir)
    opens = bids.select("auctionid", F.lit("open").alias("kind"), F.col("openbid").alias("amount"))
    placed = bids.select("auctionid", F.lit("bid").alias("kind"), F.col("bid").alias("amount"))
    return opens.union(placed)


BID_AMOUNTS_UNION_SQL = """
SELECT auctionid, 'open' AS kind, openbid AS amount FROM auction_bids
UNION ALL SELECT auctionid, 'bid' AS kind, bid AS amount FROM auction_bids"""
