"""Passenger jobs over ``passengers``: derived features, profiles, CSV round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.text import extract_title
from portico.operators.profiling import null_profile
from portico.session import scratch_path
from portico.sources.files import has_line_breaks, read_csv, write_csv
from portico.tables import read_table

TABLE = "passengers"

# Rare titles folded into common ones before imputing age.
TITLE_MAP = {
    "Mlle": "Miss", "Mme": "Miss", "Ms": "Miss",
    "Dr": "Mr", "Major": "Mr", "Capt": "Mr", "Sir": "Mr", "Don": "Mr",
    "Lady": "Mrs", "Countess": "Mrs",
    "Jonkheer": "Other", "Col": "Other", "Rev": "Other",
}
# Default age per (mapped) title for passengers without an age.
TITLE_AGE = {"Miss": 22.0, "Other": 45.0, "Master": 6.0, "Mr": 32.0, "Mrs": 33.0}
DEFAULT_PORT = "S"


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)


def mapped_title(name: Column) -> Column:
    raw = extract_title(name)
    return F.coalesce(_lookup(TITLE_MAP, raw), raw)


def passenger_feature_columns(df: DataFrame) -> list[Column]:
    title = mapped_title(F.col("name"))
    family = (F.col("sibsp") + F.col("parch")).cast("int")
    return [title.alias("title"),
            F.coalesce(F.col("age"), _lookup(TITLE_AGE, title)).alias("age"),
            F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)).alias("embarked"),
            family.alias("family_size"), (family == 0).alias("alone")]


def with_passenger_features(df: DataFrame) -> DataFrame:
    """All passenger columns with title, imputed age, port, family size and alone."""
    feats = passenger_feature_columns(df)
    replaced = {"age", "embarked"}
    return df.select(*[c for c in df.columns if c not in replaced], *feats)


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    return df.select("passenger_id", *passenger_feature_columns(df))


def _title_sql() -> str:
    raw = "NULLIF(regexp_extract(name, '([A-Za-z]+)\\.', 1), '')"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in TITLE_MAP.items())
    return f"CASE {raw} {cases} ELSE {raw} END"


PASSENGER_FEATURES_SQL = f"""
WITH t AS (SELECT *, {_title_sql()} AS title FROM passengers)
SELECT passenger_id, title,
  coalesce(age, CASE title {' '.join(f"WHEN '{k}' THEN {v}" for k, v in TITLE_AGE.items())} END) AS age,
  coalesce(embarked, 'S') AS embarked, CAST(sibsp + parch AS INTEGER) AS family_size,
  (sibsp + parch) = 0 AS alone
FROM t"""


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_passengers(spark, data_dir))


def passenger_survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_passengers(spark, data_dir).groupBy("pclass", "survived")
            .agg(F.count(F.lit(1)).alias("passengers")))


PASSENGER_SURVIVAL_BY_CLASS_SQL = """
SELECT pclass, survived, count(*) AS passengers FROM passengers GROUP BY pclass, survived"""


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, files: int = 4) -> DataFrame:
    """Write with a header in at most ``files`` files (overwriting, twice, so a
    rerun leaves one copy) and read back with inferred types, dropping
    malformed lines. Quotes inside values are doubled, as in standard CSV."""
    write_csv(df, path, files=files)
    write_csv(df, path, files=files)
    return read_csv(spark, path, header=True, infer=True, drop_malformed=True, line_breaks=has_line_breaks(df))


def passenger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_round_trip(spark, _passengers(spark, data_dir), scratch_path(spark, "passengers-csv"))


PASSENGER_CSV_ROUND_TRIP_SQL = "SELECT * FROM passengers"


SURVIVAL_NUMERIC = ["pclass", "age", "sibsp", "parch", "fare", "family_size"]
SURVIVAL_STRINGS = ["sex", "embarked", "title"]


def survival_prediction(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Plain logistic regression (80/20) and a tuned random forest (70/30) on
    derived passenger features; held-out accuracy and AUC from probabilities."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    from portico.operators import models as M
    from portico.operators.sampling import hash_split_label

    df = with_passenger_features(_passengers(spark, data_dir))
    df = df.withColumn("alone_flag", F.col("alone").cast("double")).withColumn(
        "label", F.col("survived").cast("double"))
    inputs = SURVIVAL_NUMERIC + SURVIVAL_STRINGS + ["alone_flag"]
    df = df.dropna(subset=inputs + ["label"]).persist()
    indexed = [f"{c}_idx" for c in SURVIVAL_STRINGS]
    features = Pipeline(stages=[
        StringIndexer(inputCols=SURVIVAL_STRINGS, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=SURVIVAL_NUMERIC + ["alone_flag"] + indexed, outputCol="features")])

    rows = []
    for model_name, weights, tuned in (("logistic_regression", [0.8, 0.2], False),
                                       ("random_forest", [0.7, 0.3], True)):
        split = hash_split_label(["passenger_id"], weights, ["train", "test"], seed)
        labelled = df.withColumn("_split", split)
        train_raw, test_raw = labelled.where("_split = 'train'"), labelled.where("_split = 'test'")
        prep = features.fit(train_raw)
        train, test = prep.transform(train_raw).persist(), prep.transform(test_raw)
        if tuned:
            est, grid = M.classifier_grid("random_forest", 2, 0)
            model = M.tune(est, grid, train, 2)
        else:
            model = LogisticRegression().fit(train)
        pred = model.transform(test).persist()
        rows.append((model_name, pred.count(), M.accuracy(pred), M.binary_auc(pred, "probability")))
        train.unpersist()
        pred.unpersist()
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double, auc double")


def _null_profile_sql(columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column, count(*) - count({c}) AS nulls, "
             f"100.0 * (count(*) - count({c})) / count(*) AS percent FROM passengers" for c in columns]
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE nulls > 0"


# Null count and percentage per passenger column with nulls.
PASSENGER_NULL_PROFILE_SQL = _null_profile_sql(
    ["passenger_id", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin",
     "embarked", "survived"])
