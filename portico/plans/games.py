"""Video game sales jobs over ``game_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.session import scratch_path
from portico.sources.stores import export_and_read_back
from portico.tables import read_table

TABLE = "game_sales"
MISSING_YEAR = "N/A"


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def game_releases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and sales per year as stored text; the 'N/A' group is removed
    after aggregation, comparing text to text."""
    counts = _games(spark, data_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("releases"), F.sum("global_sales").alias("global_sales"))
    return counts.where(F.col("year").isNotNull() & (F.col("year") != F.lit(MISSING_YEAR)))


GAME_RELEASES_BY_YEAR_SQL = """
SELECT year, count(*) AS releases, sum(global_sales) AS global_sales FROM game_sales
GROUP BY year HAVING year IS NOT NULL AND year <> 'N/A'"""


def platform_genre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and sales for every platform x genre pair, zero where none.

    The two distinct lists are small dimension tables, so their cross product
    is built from them and joined to the aggregated sales (not to the rows).
    """
    games = _games(spark, data_dir)
    platforms = games.select("platform").where(F.col("platform").isNotNull()).distinct()
    genres = games.select("genre").where(F.col("genre").isNotNull()).distinct()
    sales = games.groupBy("platform", "genre").agg(
        F.count(F.lit(1)).alias("games"), F.sum("global_sales").alias("sales"))
    grid = platforms.crossJoin(genres)
    return grid.join(sales, ["platform", "genre"], "left").select(
        "platform", "genre", F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        F.coalesce("sales", F.lit(0.0)).alias("global_sales"))


PLATFORM_GENRE_GRID_SQL = """
WITH p AS (SELECT DISTINCT platform FROM game_sales WHERE platform IS NOT NULL),
g AS (SELECT DISTINCT genre FROM game_sales WHERE genre IS NOT NULL),
s AS (SELECT platform, genre, count(*) AS games, sum(global_sales) AS sales FROM game_sales GROUP BY ALL)
SELECT p.platform, g.genre, coalesce(s.games, 0) AS games, coalesce(s.sales, 0.0) AS global_sales
FROM p CROSS JOIN g LEFT JOIN s ON s.platform = p.platform AND s.genre = g.genre"""


def game_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts with total, mean and minimum global sales."""
    games = _games(spark, data_dir)
    return games.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(len(games.columns)).alias("columns"),
        F.sum("global_sales").alias("total_sales"), F.avg("global_sales").alias("mean_sales"),
        F.min("global_sales").alias("min_sales"))


GAME_SALES_PROFILE_SQL = """
SELECT count(*) AS rows, 11 AS columns, sum(global_sales) AS total_sales,
       avg(global_sales) AS mean_sales, min(global_sales) AS min_sales FROM game_sales"""


def object_store_export(spark: SparkSession, data_dir: str, uri: str | None = None,
                        store_options: dict[str, str] | None = None) -> DataFrame:
    """Export game sales as CSV to an object-store URI and read it back."""
    target = uri or scratch_path(spark, "game-sales-export")
    return export_and_read_back(spark, _games(spark, data_dir), target, store_options)


OBJECT_STORE_EXPORT_SQL = "SELECT * FROM game_sales"
