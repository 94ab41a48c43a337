"""Model fitting and evaluation: k-means, regression, rule-augmented models,
classifier comparison by cross-validation.

Training data is persisted while it is reused across fits and released after.
Only fitted parameters (centres, coefficients, metrics) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, MultilayerPerceptronClassifier,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, ClusteringEvaluator,
                                   MulticlassClassificationEvaluator)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- k-means

SETTLED = 1e-9  # movement of a centre, relative to the largest entry, above the rounding of sums

def _sq_dist(features: Column, centre: Sequence[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    diffs = F.zip_with(features, c, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest centre (squared Euclidean), native expressions."""
    d = F.array(*[_sq_dist(features, c) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def converged_kmeans(df: DataFrame, features: str, k: int, seed: int = 1,
                     max_rounds: int = 1000, start: str = "kmeans") -> tuple[DataFrame, list[list[float]]]:
    """k-means run to a fixed point: every row sits at its nearest centre and
    every centre is the mean of its members.

    Spark's k-means runs until its centres hardly move (bisecting k-means, with
    ``start="bisecting"``, only gives the start); Lloyd rounds of (assign with
    native expressions, average per cluster) then go on until they stand still.
    Those read every row much more slowly, so few should be left for them.
    Each round is one aggregation returning k centres. Returns the rows with
    ``cluster`` and ``centre`` (array<double>) and the centres.
    """
    data = df.withColumn(features, F.col(features).cast("array<double>")).persist()
    dim = len(data.select(features).first()[0])
    vec = data.select(array_to_vector(F.col(features)).alias("features"))
    if start == "bisecting":
        algo = BisectingKMeans(k=k, seed=seed, maxIter=50, featuresCol="features")
    else:
        largest = data.agg(F.max(F.greatest(F.array_max(features), -F.array_min(features)))).first()[0]
        algo = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=SETTLED * max(1.0, largest), featuresCol="features")
    model = algo.fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        assigned = data.select(F.col(features), nearest_centre(F.col(features), centres).alias("cluster"))
        means = assigned.groupBy("cluster").agg(
            *[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dim)]).collect()
        new = [list(c) for c in centres]
        for row in means:
            new[row["cluster"]] = [float(row[f"m{i}"]) for i in range(dim)]
        moved = any(abs(a - b) > 1e-12 * max(1.0, abs(a)) for c0, c1 in zip(centres, new)
                    for a, b in zip(c0, c1))
        centres = new
        if not moved:
            break
    else:
        raise RuntimeError(f"k-means did not converge within {max_rounds} rounds")
    table = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    cluster = nearest_centre(F.col(features), centres)
    out = data.withColumn("cluster", cluster).withColumn(
        "centre", F.element_at(table, F.col("cluster") + 1))
    return out, centres


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))


def kmeans_sweep(features_df: DataFrame, features: str, ks: Sequence[int], fraction: float = 0.1,
                 sample_seed: int = 42, seed: int = 1, init_steps: int = 4, max_iter: int = 20,
                 tol: float = 1e-4) -> list[tuple[int, float]]:
    """Fit k-means on a Bernoulli sample for each k; silhouette (squared
    Euclidean) of assigning every row."""
    vec = features_df.select(array_to_vector(F.col(features).cast("array<double>")).alias("features")).persist()
    sample = vec.sample(False, fraction, sample_seed).persist()
    evaluator = ClusteringEvaluator(featuresCol="features", metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    out = []
    for k in ks:
        model = KMeans(k=k, seed=seed, initSteps=init_steps, maxIter=max_iter, tol=tol,
                       featuresCol="features").fit(sample)
        out.append((int(k), float(evaluator.evaluate(model.transform(vec)))))
    sample.unpersist()
    vec.unpersist()
    return out


# ---------------------------------------------------------------- regression

def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one dense vector column (native array -> vector)."""
    return df.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def elastic_net(train: DataFrame, label: str, max_iter: int = 10, reg: float = 0.3,
                mix: float = 0.8):
    return LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=mix,
                            labelCol=label, featuresCol="features").fit(train)


# Comparison operators a rule may use.
RULE_OPERATORS = {"=": lambda c, v: c == v, "<": lambda c, v: c < v, ">": lambda c, v: c > v,
                  "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v}


def _rule_match(columns: Sequence[str], rule: tuple) -> Column | None:
    col, op, value, _ = rule
    if op not in RULE_OPERATORS:
        raise ValueError(f"unknown rule operator: {op!r}")
    if col not in columns:
        return None
    c = F.col(col)
    return F.coalesce(RULE_OPERATORS[op](c, F.lit(value)), F.lit(False))


class RuleAugmentedEstimator(Estimator):
    """Trains a base estimator only on rows that no hand rule covers.

    ``rules`` are (column, operator, value, result) with operators
    =, <, >, <=, >=; a null value matches no rule; a rule on an absent column
    is skipped; an unknown operator is an error.
    """

    def __init__(self, base: Estimator, rules: Sequence[tuple]):
        super().__init__()
        self.base = base
        self.rules = list(rules)

    def covered(self, df: DataFrame) -> Column:
        conds = [c for c in (_rule_match(df.columns, r) for r in self.rules) if c is not None]
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    def _fit(self, df: DataFrame) -> "RuleAugmentedModel":
        return RuleAugmentedModel(self.base.fit(df.where(~self.covered(df))), self.rules)


class RuleAugmentedModel(Model):
    """Last matching rule gives the prediction (source 'rule'); otherwise the
    fitted model does (source 'model')."""

    def __init__(self, model: Model, rules: Sequence[tuple]):
        super().__init__()
        self.model = model
        self.rules = list(rules)

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(df)
        pred, source = F.col("prediction").cast("double"), F.lit("model")
        for rule in self.rules:
            m = _rule_match(df.columns, rule)
            if m is None:
                continue
            pred = F.when(m, F.lit(float(rule[3]))).otherwise(pred)
            source = F.when(m, F.lit("rule")).otherwise(source)
        return scored.withColumn("source", source).withColumn("prediction", pred)


# ---------------------------------------------------------------- classifiers

def classifier_grid(name: str, classes: int, dim: int):
    """(estimator, param grid) of a named classifier; grid None means no tuning."""
    lr = LogisticRegression()
    if name == "logistic_regression":
        return lr, ParamGridBuilder().addGrid(lr.maxIter, [10, 15, 20]).build()
    if name == "one_vs_rest":
        base = LogisticRegression()
        return OneVsRest(classifier=base), ParamGridBuilder().addGrid(base.regParam, [0.1, 0.01]).build()
    if name == "linear_svc":
        svc = LinearSVC()
        return svc, ParamGridBuilder().addGrid(svc.maxIter, [10, 15]).addGrid(svc.regParam, [0.1, 0.01]).build()
    if name == "naive_bayes":
        nb = NaiveBayes(modelType="multinomial")
        return nb, ParamGridBuilder().addGrid(nb.smoothing, [0.0, 0.2, 0.4, 0.6]).build()
    if name == "random_forest":
        rf = RandomForestClassifier(seed=42)
        return rf, ParamGridBuilder().addGrid(rf.maxDepth, [2, 5, 10]).build()
    if name == "gradient_boosted_trees":
        gbt = GBTClassifier(seed=42)
        return gbt, ParamGridBuilder().addGrid(gbt.maxIter, [10, 15, 50, 100]).build()
    if name == "decision_tree":
        dt = DecisionTreeClassifier(seed=42)
        return dt, ParamGridBuilder().addGrid(dt.maxBins, [10, 20, 40, 80, 100]).build()
    if name == "multilayer_perceptron":
        return MultilayerPerceptronClassifier(layers=[dim, dim + 1, dim, classes], maxIter=100,
                                              blockSize=128, seed=1234), None
    raise ValueError(name)


BINARY_ONLY = {"linear_svc", "gradient_boosted_trees"}
ALL_CLASSIFIERS = ["logistic_regression", "one_vs_rest", "linear_svc", "naive_bayes",
                   "random_forest", "gradient_boosted_trees", "decision_tree", "multilayer_perceptron"]


def tune(estimator, grid, train: DataFrame, folds: int, seed: int = 42, parallelism: int = 4):
    """Best grid point by k-fold cross-validation on weighted F1, refit on all training rows."""
    if not grid:
        return estimator.fit(train)
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(metricName="f1"),
                        numFolds=folds, seed=seed, parallelism=parallelism)
    return cv.fit(train).bestModel


def accuracy(pred: DataFrame) -> float:
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(pred)


def leaderboard(spark, train: DataFrame, test: DataFrame, names: Sequence[str], folds: int,
                classes: int, dim: int) -> tuple[DataFrame, dict]:
    """Held-out accuracy (percent) per classifier; binary-only models get status
    'N/A' on more than two classes. Returns the table and the fitted models."""
    train = train.persist()
    test = test.persist()
    rows, models = [], {}
    for name in names:
        if name in BINARY_ONLY and classes > 2:
            rows.append((name, None, "N/A"))
            continue
        est, grid = classifier_grid(name, classes, dim)
        model = tune(est, grid, train, folds)
        models[name] = model
        rows.append((name, 100.0 * accuracy(model.transform(test)), "ok"))
    train.unpersist()
    test.unpersist()
    table = spark.createDataFrame(rows, "classifier string, accuracy double, status string")
    return table, models


def binary_auc(pred: DataFrame, score_col: str = "probability") -> float:
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, metricName="areaUnderROC",
                                         numBins=0).evaluate(pred)


def prediction_breakdown(pred: DataFrame) -> DataFrame:
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def as_array(col: str) -> Column:
    return vector_to_array(F.col(col))
