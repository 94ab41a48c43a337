"""Product jobs: catalog, ratings, factor model, vector catalog and similarity."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.functions.vectors import cosine_plus_one, sigmoid_dot
from portico.operators import recommend as rec
from portico.operators.models import converged_kmeans
from portico.operators.ranking import global_row_number
from portico.operators.sampling import hash_split_label
from portico.operators.similar import similar_items
from portico.operators.taste import taste_vectors
from portico.operators.top_products import recommend_new
from portico.session import checkpointed, ensure_checkpoint_dir, scratch_path, shuffles_released
from portico.sources.keyed_table import KeyedTable
from portico.tables import read_table

LOG = logging.getLogger(__name__)
VECTOR_DIM = 25


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.product_catalog(read_table(spark, data_dir, "products"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.ingest_ratings(read_table(spark, data_dir, "product_ratings"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir).select("asin", "title", "brand", "main_cat", "image")


_CATALOG_SQL = """
WITH r AS (SELECT *, coalesce(category[-1], '') AS main_cat,
  row_number() OVER (PARTITION BY asin ORDER BY title DESC NULLS LAST, brand DESC NULLS LAST,
                     coalesce(category[-1], '') DESC, image DESC) AS pick
  FROM products WHERE asin IS NOT NULL),
catalog AS (SELECT asin, title, brand, main_cat, image FROM r WHERE pick = 1)"""
PRODUCT_CATALOG_SQL = _CATALOG_SQL + "\nSELECT * FROM catalog"


def catalog_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir).groupBy("main_cat").agg(F.count(F.lit(1)).alias("products"))


CATALOG_CATEGORY_COUNTS_SQL = _CATALOG_SQL + \
    "\nSELECT main_cat, count(*) AS products FROM catalog GROUP BY main_cat"


def rating_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratings(spark, data_dir)


RATING_INGEST_SQL = """
SELECT reviewerID AS reviewerId, asin, CAST(avg(overall) AS FLOAT) AS rating, count(*) AS ratings
FROM product_ratings WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL
GROUP BY reviewerID, asin"""


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "product_ratings").where(
        F.col("asin").isNotNull() & F.col("overall").isNotNull())
    return r.groupBy("asin").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("reviewerID").alias("reviewers"),
        F.avg("overall").alias("mean_rating"),
        F.avg((F.col("overall") == 5).cast("double")).alias("five_star_share"),
        F.max("unixReviewTime").alias("last_review"))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: ratings, distinct reviewers, mean, five-star share, latest time.
    Counts are combined map-side, and distinct reviewers are first grouped by
    (product, reviewer), so a product with a tenth of all rows does not sit in one task."""
    return _summary(spark, data_dir)


PRODUCT_RATING_SUMMARY_SQL = """
SELECT asin, count(*) AS ratings, count(DISTINCT reviewerID) AS reviewers, avg(overall) AS mean_rating,
       avg(CASE WHEN overall = 5 THEN 1.0 ELSE 0.0 END) AS five_star_share, max(unixReviewTime) AS last_review
FROM product_ratings WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin"""


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product numbered by rating count, then mean rating, then asin."""
    s = _summary(spark, data_dir).select("asin", "ratings", "mean_rating")
    numbered = global_row_number(s, [F.col("ratings").desc(), F.col("mean_rating").desc(), F.col("asin").asc()])
    return numbered.withColumn("row_number", F.col("row_number").cast("int"))


TOP_RATED_PRODUCTS_SQL = """
WITH s AS (SELECT asin, count(*) AS ratings, avg(overall) AS mean_rating FROM product_ratings
           WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin)
SELECT asin, ratings, mean_rating,
       CAST(row_number() OVER (ORDER BY ratings DESC, mean_rating DESC, asin) AS INTEGER) AS row_number FROM s"""


def ratings_by_main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings joined to the catalog, counted per main category. Ratings are
    pre-aggregated per product before the join, so a hot product is one row."""
    r = read_table(spark, data_dir, "product_ratings")
    per_product = r.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"),
                                        F.count("overall").alias("m"))
    joined = per_product.join(_catalog(spark, data_dir).select("asin", "main_cat"), "asin")
    return joined.groupBy("main_cat").agg(
        F.sum("n").alias("ratings"), (F.sum("s") / F.sum("m")).alias("mean_rating"))


RATINGS_BY_MAIN_CATEGORY_SQL = _CATALOG_SQL + """
SELECT c.main_cat, count(*) AS ratings, avg(r.overall) AS mean_rating
FROM product_ratings r JOIN catalog c ON r.asin = c.asin GROUP BY c.main_cat"""


def _upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.upsert_vectors(read_table(spark, data_dir, "product_vectors"))


def vector_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge vector versions by asin and write the result as a new catalog
    version (never over the version being read)."""
    current = read_table(spark, data_dir, "product_vectors")
    merged = rec.upsert_vectors(current)
    target = scratch_path(spark, "vector-catalog")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def vector_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the vector catalog before and after the merge."""
    current = read_table(spark, data_dir, "product_vectors")
    return current.agg(F.count(F.lit(1)).alias("before"),
                       F.count_distinct("asin").alias("after"))


VECTOR_CATALOG_UPSERT_SQL = """
SELECT asin, model_factor, model_version, model_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY model_timestamp DESC, model_version DESC) AS pick
  FROM product_vectors WHERE asin IS NOT NULL) WHERE pick = 1"""


CATALOG_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("asin", "title", "brand", "main_cat")],
    T.StructField("image", T.ArrayType(T.StringType())), T.StructField("model_factor", T.ArrayType(T.FloatType())),
    T.StructField("model_version", T.StringType()), T.StructField("model_timestamp", T.LongType()),
])


def merge_entries(rows: DataFrame) -> DataFrame:
    """One catalog entry per asin: product details from the row that has them, model
    fields, null or not, from the newest model."""
    model = ["model_factor", "model_version", "model_timestamp"]
    newest = F.max_by(F.struct(*model), F.struct("model_timestamp", "model_version"))
    details = [F.max(c).alias(c) for c in ("title", "brand", "main_cat", "image")]
    return rows.groupBy("asin").agg(*details, newest.alias("_m")).select("asin", "title", "brand", "main_cat", "image", "_m.*")


def load_search_catalog(catalog: DataFrame, vectors: DataFrame, folder: str) -> KeyedTable:
    """Product details as the first version of a catalog at ``folder``, then every
    published set of model factors as one more, in order of time and model version.

    A load rewrites only the parts of the catalog that it touches. Row counts
    before and after each load are logged.
    """
    table = KeyedTable(catalog.sparkSession, folder, ["asin"], CATALOG_SCHEMA)
    known = vectors.where("asin is not null")
    loads = known.select("model_timestamp", "model_version").distinct().orderBy("model_timestamp", "model_version").collect()

    def missing(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in CATALOG_SCHEMA.fields])

    table.merge(missing(catalog), merge_entries)
    for at, version in loads:
        table.merge(missing(known.where((F.col("model_timestamp") == at) & (F.col("model_version") == version))), merge_entries)
    before = 0
    for number, rows in table.counts():
        LOG.info("catalog version %s: %s rows before, %s after", number, before, rows)
        before = rows
    return table


def product_search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog behind the similarity search after all of its loads."""
    return load_search_catalog(_catalog(spark, data_dir), read_table(spark, data_dir, "product_vectors"),
                               scratch_path(spark, "search-catalog")).read()


# Product details with the newest model factors; either may be missing.
PRODUCT_SEARCH_CATALOG_SQL = _CATALOG_SQL + """,
v AS (SELECT asin, model_factor, model_version, model_timestamp FROM product_vectors WHERE asin IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY asin ORDER BY model_timestamp DESC, model_version DESC) = 1)
SELECT coalesce(c.asin, v.asin) AS asin, title, brand, main_cat, image, model_factor, model_version, model_timestamp
FROM catalog c FULL JOIN v ON c.asin = v.asin"""


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.catalog_vectors(_upserted(spark, data_dir), _catalog(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten most similar products per product within its main category."""
    ensure_checkpoint_dir(spark)
    # The item table feeds block sizing, queries, candidates and titles; a
    # reliable checkpoint computes the merge and catalog joins once.
    items = checkpointed(_items(spark, data_dir))
    return similar_items(items, n)


def product_cosine_scores(spark: SparkSession, data_dir: str, asin: str | None = None,
                          category: str | None = None) -> DataFrame:
    """Every product of a category scored against one query product (cosine + 1)."""
    items = _items(spark, data_dir)
    usable = F.col("model_factor").isNotNull() & F.exists("model_factor", lambda x: x != 0)
    query = items.where(usable)
    query = query.where(F.col("asin") == asin) if asin else query.orderBy("asin").limit(1)
    q = query.select(F.col("model_factor").alias("_q"), F.col("main_cat").alias("_cat"))
    cands = items.crossJoin(F.broadcast(q))
    cands = cands.where(F.col("main_cat") == (F.lit(category) if category else F.col("_cat")))
    return cands.select("asin", cosine_plus_one(F.col("_q"), F.col("model_factor")).alias("score"))


def user_vector_scores(spark: SparkSession, data_dir: str, vector: list[float] | None = None,
                       category: str = "Cooking") -> DataFrame:
    """Products of a category scored by the logistic function of the dot product."""
    q = F.array(*[F.lit(float(x)) for x in (vector or [0.2] * VECTOR_DIM)])
    items = _items(spark, data_dir).where(F.col("main_cat") == category)
    return items.select("asin", sigmoid_dot(q, F.col("model_factor")).alias("score"))


def product_lookup(spark: SparkSession, data_dir: str, brand: str = "Norvale", n: int = 10) -> DataFrame:
    """Catalog rows of one brand (exact), the n smallest asins, with the match
    count and the catalog size for reconciliation."""
    catalog = _catalog(spark, data_dir)
    matches = catalog.where(F.col("brand") == brand)
    counts = catalog.agg(F.count(F.lit(1)).alias("catalog_rows"),
                         F.count_if(F.col("brand") == brand).alias("matches"))
    top = matches.orderBy("asin").limit(n).select("asin", "title", "brand")
    return top.crossJoin(F.broadcast(counts)).select("asin", "title", "brand", "matches", "catalog_rows")


PRODUCT_LOOKUP_SQL = _CATALOG_SQL + """
SELECT asin, title, brand, (SELECT count(*) FROM catalog WHERE brand = 'Norvale') AS matches,
       (SELECT count(*) FROM catalog) AS catalog_rows
FROM catalog WHERE brand = 'Norvale' ORDER BY asin LIMIT 10"""


class Recommendations(NamedTuple):
    """Products per reviewer, and how well the model behind them fits its ratings."""

    rows: DataFrame
    training_rmse: float


def recommend_products(raw: DataFrame, n: int = 10) -> Recommendations:
    """The ``n`` best unrated products of every reviewer in raw ratings, by one factor
    model of them all: ``reviewerId``, ``rank``, ``asin`` and ``predicted_rating``."""
    ensure_checkpoint_dir(raw.sparkSession)
    ratings = checkpointed(rec.ingest_ratings(raw).select("reviewerId", "asin", "rating"))
    model, users, items, indexed = rec.fit_factors(ratings)
    rmse = training_rmse(model, indexed)
    best = recommend_new(model.userFactors.select(F.col("id").alias("user"), "features"),
                         model.itemFactors.select(F.col("id").alias("item"), "features"), indexed.select("user", "item"), n)
    rows = checkpointed(best.join(users, "user").join(items, "item").select(
        "reviewerId", "rank", "asin", F.col("score").alias("predicted_rating")))
    users.unpersist(), items.unpersist()
    return Recommendations(rows, rmse)


def recommend_to_new(raw: DataFrame, vectors: DataFrame, version: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` best unrated products of reviewers who came after a model was published.

    ``version`` defaults to the one with the most vectors. Its item factors stay as
    they are; those that are null or all zero are left out. A reviewer is new if all
    their ratings are dated from the version's first publication on. Each gets the
    taste vector that fits their ratings best, whatever others rate.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    if version is None:
        most = vectors.groupBy("model_version").count().orderBy(F.desc("count"), F.desc("model_version")).first()
        version = most.model_version if most else ""
    own = vectors.where(F.col("model_version") == version)
    published = own.agg(F.min("model_timestamp")).first()[0]
    usable = own.where("asin is not null and exists(model_factor, x -> x != 0)").dropDuplicates(["asin"])
    fresh = (raw.where("reviewerID is not null").groupBy(F.col("reviewerID").alias("reviewerId"))
             .agg(F.min("unixReviewTime").alias("_first")).where(F.col("_first") >= F.lit(published)).select("reviewerId"))
    ratings = rec.ingest_ratings(raw).join(fresh, "reviewerId", "left_semi").checkpoint()
    users, items = rec.id_mapping(ratings, "reviewerId", "user").checkpoint(), rec.id_mapping(usable, "asin", "item").checkpoint()
    known = ratings.join(users, "reviewerId").join(items, "asin").select("user", "item", "rating").checkpoint()
    factors = usable.join(items, "asin").select("item", F.col("model_factor").alias("features")).checkpoint()
    best = recommend_new(taste_vectors(known, factors).checkpoint(), factors, known.select("user", "item"), n)
    return best.join(users, "user").join(items, "item").select(
        "reviewerId", "rank", "asin", F.col("score").cast("double").alias("predicted_rating"))


def new_reviewer_recommendations(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Ten products for every reviewer who joined after the factor model was published."""
    return recommend_to_new(read_table(spark, data_dir, "product_ratings"), read_table(spark, data_dir, "product_vectors"), version)


def training_rmse(model: ALSModel, indexed: DataFrame) -> float:
    """Root mean square error of a factor model on the ratings it was fitted on, also logged."""
    with shuffles_released(indexed.sparkSession):
        rmse = rec.rmse(model.transform(indexed)).first()["rmse"]
    LOG.info("factor model: training RMSE %s", rmse)
    return rmse


def als_item_factors_publish(spark: SparkSession, data_dir: str, version: str = "als-v1") -> DataFrame:
    """Fit the factor model on all ratings, log its training RMSE, publish item factors and
    upsert them into a new version of the vector catalog. Returns the published rows."""
    ensure_checkpoint_dir(spark)
    ratings = checkpointed(_ratings(spark, data_dir))
    model, users, items, indexed = rec.fit_factors(ratings)
    training_rmse(model, indexed)
    factors = rec.export_item_factors(model, items, version)
    root = scratch_path(spark, "item-factors")
    factors.write.mode("overwrite").parquet(f"{root}/factors")
    users.unpersist(), items.unpersist()
    published = spark.read.parquet(f"{root}/factors")
    current = read_table(spark, data_dir, "product_vectors")
    rec.upsert_vectors(current, published).write.mode("overwrite").parquet(f"{root}/catalog")
    return published


def als_rating_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out evaluation: 80/20 split by hash of (reviewer, product); test
    pairs with an id unseen in training are dropped and counted."""
    ratings = _ratings(spark, data_dir).withColumn(
        "_split", hash_split_label(["reviewerId", "asin"], [0.8, 0.2], ["train", "test"], seed)).cache()
    train = ratings.where(F.col("_split") == "train").drop("_split")
    test = ratings.where(F.col("_split") == "test").drop("_split")
    model, users, items, indexed = rec.fit_factors(train)
    scored_train = rec.rmse(model.transform(indexed))
    scored_test = rec.rmse(rec.predict_ratings(model, test, users, items))
    test_rows = test.agg(F.count(F.lit(1)).alias("_all"))
    return (scored_train.select(F.lit("train").alias("split"), "rows", F.lit(0).cast("long").alias("cold_start"), "rmse")
            .unionByName(scored_test.crossJoin(test_rows).select(
                F.lit("test").alias("split"), "rows", (F.col("_all") - F.col("rows")).alias("cold_start"), "rmse")))


def product_vector_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 1) -> DataFrame:
    """Cluster usable 25-long product vectors with a converged k-means."""
    vecs = _upserted(spark, data_dir).where(
        F.col("model_factor").isNotNull() & (F.size("model_factor") == VECTOR_DIM))
    feats = vecs.select("asin", F.col("model_factor").cast("array<double>").alias("features"))
    assigned, _ = converged_kmeans(feats, "features", k, seed)
    return assigned.select("asin", "cluster", "centre")


_ITEMS_SQL = _CATALOG_SQL + """,
v AS (SELECT asin, model_factor FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY model_timestamp DESC, model_version DESC) AS pick
  FROM product_vectors WHERE asin IS NOT NULL) WHERE pick = 1),
items AS (SELECT v.asin, CAST(v.model_factor AS DOUBLE[]) AS f, c.main_cat FROM v JOIN catalog c ON v.asin = c.asin)"""

# Cosine + 1 of every product in the query product's category (first usable asin).
PRODUCT_COSINE_SCORES_SQL = _ITEMS_SQL + """,
q AS (SELECT f AS qf, main_cat AS qcat FROM items
      WHERE f IS NOT NULL AND len(list_filter(f, lambda x: x <> 0)) > 0 ORDER BY asin LIMIT 1)
SELECT asin, CASE WHEN f IS NULL OR len(f) <> len(qf) OR list_dot_product(f, f) = 0 OR list_dot_product(qf, qf) = 0
  THEN 0.0 ELSE list_dot_product(qf, f) / (sqrt(list_dot_product(qf, qf)) * sqrt(list_dot_product(f, f))) + 1 END AS score
FROM items, q WHERE main_cat = qcat"""

# Logistic of the dot product with a constant 0.2 vector, products of one category.
USER_VECTOR_SCORES_SQL = _ITEMS_SQL + f"""
SELECT asin, CASE WHEN f IS NULL OR len(f) <> {VECTOR_DIM} THEN 0.0
  ELSE 1.0 / (1.0 + exp(-list_dot_product(f, CAST([{', '.join(['0.2'] * VECTOR_DIM)}] AS DOUBLE[])))) END AS score
FROM items WHERE main_cat = 'Cooking'"""


# 2026-03-01 00:00 UTC in epoch seconds, when the collection of ratings begins.
SPAN_START = 1772323200


def rating_late_arrivals(spark: SparkSession, data_dir: str, span_start: int = SPAN_START) -> DataFrame:
    """Ratings dated before the collection span, per product and month (UTC)."""
    late = read_table(spark, data_dir, "product_ratings").where(F.col("unixReviewTime") < span_start)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unixReviewTime") / 86400).cast("int"))
    return late.groupBy("asin", F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("ratings"))


# Late ratings per product and month.
RATING_LATE_ARRIVALS_SQL = f"""
SELECT asin, CAST(date_trunc('month', make_timestamp(unixReviewTime * 1000000)) AS DATE) AS month, count(*) AS ratings
FROM product_ratings WHERE unixReviewTime < {SPAN_START} GROUP BY ALL"""
