"""A stored model that puts new headlines into categories."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, SQLTransformer, StopWordsRemover, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.operators import features as FE
from portico.session import scratch_path
from portico.tables import read_table

CUTOFF = datetime(2026, 3, 25)
TERM_BUCKETS = 1 << 18
# ASCII letters and spaces in lower case, as for all headline tokens.
CLEAN_TITLE = "SELECT *, lower(regexp_replace(coalesce(title, ''), '[^A-Za-z ]', '')) AS clean_title FROM __THIS__"


def train_category_model(headlines: DataFrame, path: str) -> DataFrame:
    """Fit text preparation and classifier on (title, category) rows and store them at
    ``path`` as one model. Returns the label mapping: ``label`` and ``category``.

    Rows without title or category are left out.
    """
    known = headlines.dropna(subset=["title", "category"]).select("title", "category")
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(known)
    stages = [
        SQLTransformer(statement=CLEAN_TITLE),
        RegexTokenizer(inputCol="clean_title", outputCol="tokens", pattern=r"\W+"),
        StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=FE.english_stop_words()),
        HashingTF(inputCol="filtered", outputCol="features", numFeatures=TERM_BUCKETS),
        NaiveBayes(modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels),
    ]
    Pipeline(stages=stages).fit(indexer.transform(known)).write().overwrite().save(path)
    return label_mapping(headlines.sparkSession, path)


def label_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Numeric label and category text of a stored model."""
    labels = PipelineModel.load(path).stages[-1].getLabels()
    return spark.createDataFrame([(float(i), c) for i, c in enumerate(labels)], "label double, category string")


def predict_category(headlines: DataFrame, path: str) -> DataFrame:
    """``headlines`` with ``predicted_category`` by the model stored at ``path``: null for
    a null title, and the commonest category for one without usable words."""
    scored = PipelineModel.load(path).transform(headlines.drop("predicted_category", "category"))
    found = F.when(F.col("title").isNotNull(), F.col("predicted_category")).alias("predicted_category")
    return scored.select(*[c for c in headlines.columns if c not in ("predicted_category", "category")], found)


def headline_category_prediction(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Categories for the headlines from ``cutoff`` on, learned from those before."""
    headlines = read_table(spark, data_dir, "headlines")
    path = scratch_path(spark, "category-model")
    train_category_model(headlines.where(F.col("published_at") < F.lit(cutoff).cast("timestamp_ntz")), path)
    fresh = headlines.where(F.col("published_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return predict_category(fresh.select("story_id", "title"), path).select("story_id", "predicted_category")
