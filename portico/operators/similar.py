"""Most similar items of the same category by cosine, exact without comparing all pairs.

Items with equal vectors are searched for once. Vectors are dealt to the closest
of their category's pivots, which makes cells of vectors with like directions. Each
vector is first compared with its own cell. How far a cell reaches from its pivot
bounds the cosine with any vector in it, so the least score found there rules out
most other cells where items form clusters. Where they form none, all cells stay.
Large parts of a category meet in one task each, which does this choice itself: a
vector is moved once for each part that its own meets, not for each cell it may need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portico.functions.vectors import norm
from portico.operators.top_products import Best, best_columns
from portico.session import checkpointed

PER_CELL = 2048
MOST_PIVOTS = 1000  # larger categories have cells of several parts
PER_CHUNK = 8192
PER_PART = 1 << 16
AT_ONCE = 1024  # vectors whose cosines are held in memory together
SLACK = 1e-9  # for the rounding of cosines
ROUGH = 1e-5  # the same in single precision
GROUP = ["main_cat", "length"]
PLACED = "main_cat string, length int, chunk int, shape string, unit array<double>, cell long, near double"
SCORES = "shape string, other string, score double"


def _matrix(units: pd.Series) -> np.ndarray:
    return np.stack(units.to_numpy()).astype(np.float64)


def place(shapes: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
    """The closest pivot of each vector, and the cosine with it."""
    if shapes.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in PLACED.split(", ")], dtype=object)
    pivots = pivots.sort_values("cell")
    cosines = _matrix(shapes["unit"]) @ _matrix(pivots["unit"]).T
    closest = cosines.argmax(axis=1)
    return shapes[[*GROUP, "chunk", "shape", "unit"]].assign(
        cell=pivots["cell"].to_numpy()[closest], near=cosines[np.arange(len(shapes)), closest])


def within_reach(shapes: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """Other cells that may hold a vector as similar as the least one found so far."""
    if shapes.empty or cells.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in PLACED.split(", ")], dtype=object)
    pivot = np.clip(_matrix(shapes["unit"]) @ _matrix(cells["unit"]).T, -1, 1)
    edge = np.clip(cells["near"].to_numpy(), -1, 1)[None, :]
    most = np.where(pivot >= edge, 1.0, pivot * edge + np.sqrt((1 - pivot ** 2) * (1 - edge ** 2)))
    reached = shapes["reached"].fillna(-1.0).to_numpy()[:, None]
    row, column = np.nonzero((most + 1 + SLACK >= reached)
                             & (shapes["cell"].to_numpy()[:, None] != cells["cell"].to_numpy()[None, :]))
    return shapes.iloc[row][[*GROUP, "chunk", "shape", "unit"]].assign(
        cell=cells["cell"].to_numpy()[column], near=most[row, column])


def compare(shapes: pd.DataFrame, others: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` most similar of ``others`` for each vector, itself included."""
    if shapes.empty or others.empty:
        return pd.DataFrame({"shape": [], "other": [], "score": []})
    others = others.sort_values("shape")
    units, against = _matrix(shapes["unit"]), _matrix(others["unit"]).T
    found = []
    for begin in range(0, len(units), AT_ONCE):
        row, column, score = best_columns(units[begin:begin + AT_ONCE] @ against + 1, n)
        found.append((row + begin, column, score))
    row, column, score = map(np.concatenate, zip(*found))
    return pd.DataFrame({"shape": shapes["shape"].to_numpy()[row], "other": others["shape"].to_numpy()[column],
                         "score": score})


def compare_elsewhere(shapes: pd.DataFrame, others: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` most similar of ``others`` in other cells for each vector, without those below ``reached``."""
    found = [pd.DataFrame({"shape": [], "other": [], "score": []})]
    if shapes.empty or others.empty:
        return found[0]
    others = others.sort_values("shape")
    units, names, near = _matrix(others["unit"]), others["shape"].to_numpy(), others["near"].to_numpy()
    members = others.groupby("cell").indices
    middles = [units[at[near[at].argmax()]] for at in members.values()]
    cells = pd.DataFrame({"cell": list(members), "unit": middles,
                          "near": [(units[at] @ middle).min() for at, middle in zip(members.values(), middles)]})
    narrow = {cell: units[at].astype(np.float32) for cell, at in members.items()}
    for begin in range(0, len(shapes), AT_ONCE):
        some = shapes.iloc[begin:begin + AT_ONCE].reset_index(drop=True)
        own, best = _matrix(some["unit"]), Best(len(some), n, some["reached"].fillna(-np.inf).to_numpy(), np.float64)
        for cell, open_rows in within_reach(some, cells).groupby("cell"):
            rows = open_rows.index.to_numpy()
            rows = rows[open_rows["near"].to_numpy() + 1 + SLACK >= best.least()[rows]]
            if not len(rows):
                continue
            # single precision finds the few that may count, double precision scores them
            rough, least = own[rows].astype(np.float32) @ narrow[cell].T, best.least()[rows] - 1
            if np.isinf(least).any():
                nth = max(rough.shape[1] - n, 0)
                least = np.maximum(least, np.partition(rough, nth, axis=1)[:, nth])
            row, column = np.nonzero(rough >= (least - ROUGH).astype(np.float32)[:, None])
            row, column = rows[row], members[cell][column]
            score = np.einsum("ij,ij->i", own[row], units[column]) + 1
            good = score >= best.least()[row]
            best.add(row[good], column[good], score[good])
        row, column = np.nonzero(best.score > -np.inf)
        found.append(pd.DataFrame({"shape": some["shape"].to_numpy()[row], "other": names[best.item[row, column]],
                                   "score": best.score[row, column]}))
    return pd.concat(found[1:])


def cells_of(shapes: DataFrame, per_cell: int = PER_CELL) -> DataFrame:
    """Vectors with their cell and the cosine with its pivot.

    ``shapes`` has main_cat, length, shape (a name) and unit (a vector of norm 1).
    """
    sizes = shapes.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("size")).select(
        *GROUP, F.ceil(F.col("size") / per_cell).alias("cells"), F.ceil(F.col("size") / PER_CHUNK).alias("chunks"))
    drawn = Window.partitionBy(*GROUP).orderBy(F.xxhash64("shape"), "shape")
    pivots = (shapes.withColumn("cell", F.row_number().over(drawn)).where(F.col("cell") <= MOST_PIVOTS)
              .join(sizes, GROUP).where("cell <= cells").select(*GROUP, "chunks", F.col("cell").cast("long"), "unit"))
    chunked = shapes.join(sizes, GROUP).withColumn("chunk", F.pmod(F.xxhash64("shape"), "chunks").cast("int"))
    placed = checkpointed(chunked.groupBy(*GROUP, "chunk").cogroup(_to_chunks(pivots).groupBy(*GROUP, "chunk"))
                          .applyInPandas(place, PLACED)).drop("chunk")
    parts = placed.groupBy(*GROUP, "cell").agg(F.ceil(F.count(F.lit(1)) / (4 * per_cell)).alias("parts"))
    part = F.pmod(F.xxhash64(F.lit("part"), "shape"), "parts")
    return placed.join(parts, [*GROUP, "cell"]).withColumn("cell", F.col("cell") + part * (MOST_PIVOTS + 1)).drop("parts")


def meetings(placed: DataFrame, per_part: int = PER_PART) -> tuple[DataFrame, DataFrame]:
    """Vectors that search and vectors that are found, once for every task (chunk and part) that they take part in.

    A category has as many chunks and parts as hold ``per_part`` vectors each; a cell stays in one part.
    """
    sizes = placed.groupBy(*GROUP).agg(F.ceil(F.count(F.lit(1)) / per_part).alias("parts"))
    sized, every = placed.join(sizes, GROUP), F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    searching = sized.withColumns({"chunk": F.pmod(F.xxhash64("shape"), "parts").cast("int"), "part": every})
    return searching.drop("near", "parts"), sized.withColumns(
        {"part": F.pmod(F.xxhash64("cell"), "parts").cast("int"), "chunk": every}).drop("parts")


def _to_chunks(rows: DataFrame) -> DataFrame:
    return _apart(rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks").cast("int") - 1))).drop("chunks"))


def _apart(rows: DataFrame) -> DataFrame:
    """The same columns as new ones, so that Spark can tell both sides of a cogroup apart."""
    return rows.select(*[F.col(c).alias(c) for c in rows.columns])


def _most_similar(shapes: DataFrame, n: int, per_cell: int, per_part: int) -> DataFrame:
    """``shape``, ``other`` and ``score`` of the ``n`` most similar vectors, itself included."""
    if shapes.groupBy(*GROUP).count().where(F.col("count") > per_cell).isEmpty():
        return shapes.groupBy(*GROUP).applyInPandas(lambda group: compare(group, group, n), SCORES)
    placed = checkpointed(cells_of(shapes, per_cell))
    first = checkpointed(placed.groupBy(*GROUP, "cell").applyInPandas(lambda cell: compare(cell, cell, n), SCORES))
    reached = first.groupBy("shape").agg(F.when(F.count(F.lit(1)) >= n, F.min("score")).alias("reached"))
    searching, others = meetings(placed, per_part)
    task = [*GROUP, "chunk", "part"]
    # small in bytes but long in time: Spark would put several in one task if their number were left to it
    tasks = others.select(*task).distinct().count()
    rest = checkpointed(searching.join(reached, "shape").repartition(tasks, *task).groupBy(*task)
                        .cogroup(_apart(others).repartition(tasks, *task).groupBy(*task))
                        .applyInPandas(lambda left, right: compare_elsewhere(left, right, n), SCORES))
    best = Window.partitionBy("shape").orderBy(F.col("score").desc(), "other")
    return first.unionByName(rest).withColumn("place", F.row_number().over(best)).where(F.col("place") <= n).drop("place")


def similar_items(items: DataFrame, n: int = 10, per_cell: int = PER_CELL, per_part: int = PER_PART) -> DataFrame:
    """Top ``n`` other items of the same category by cosine + 1.

    ``items``: (asin, main_cat, model_factor, title), one row per asin. A vector that
    is null, all zero or holds entries that are null or not finite has no results of
    its own and scores 0 for others, as does one of another length. Ties go to the
    smaller asin. Returns (asin, rank, similar_asin, title, score).
    """
    finite = F.forall("model_factor", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("model_factor", lambda x: x != 0), F.lit(False))
    rows = items.where("main_cat IS NOT NULL").select(
        "asin", "main_cat", "model_factor", F.when(usable, F.size("model_factor")).otherwise(0).alias("length"))

    # of equal vectors, and of those that score 0, only the smallest n + 1 ids can be results
    equal = Window.partitionBy("main_cat", "model_factor").orderBy("asin")
    shapes = checkpointed(
        rows.where("length > 0").withColumn("place", F.row_number().over(equal)).where(F.col("place") <= n + 1)
        .groupBy("main_cat", "length", "model_factor").agg(F.min("asin").alias("shape"), F.collect_list("asin").alias("asins")))
    alike = Window.partitionBy(*GROUP).orderBy("asin")
    unlike = (rows.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= n + 1)
              .groupBy("main_cat").agg(F.collect_list(F.struct("length", "asin")).alias("unlike")))

    length = norm(F.col("model_factor"))
    units = shapes.select(*GROUP, "shape", F.transform("model_factor", lambda x: x / length).alias("unit"))
    found = (_most_similar(units, n + 1, per_cell, per_part)
             .join(shapes.select(F.col("shape").alias("other"), "asins"), "other")
             .select("shape", (F.lit(0.0) - F.col("score")).alias("least"), F.explode("asins").alias("asin"))
             .groupBy("shape").agg(F.slice(F.sort_array(F.collect_list(F.struct("least", "asin"))), 1, n + 1).alias("found")))
    searched = (rows.where("length > 0").join(shapes.select("main_cat", "model_factor", "shape"), ["main_cat", "model_factor"])
                .join(found, "shape").join(unlike, "main_cat"))
    zero = F.transform(F.filter("unlike", lambda u: u["length"] != F.col("length")),
                       lambda u: F.struct(F.lit(0.0).alias("least"), u["asin"].alias("asin")))
    others = F.filter(F.sort_array(F.concat("found", zero)), lambda o: o["asin"] != F.col("asin"))
    ranked = searched.select("asin", F.posexplode(F.slice(others, 1, n)).alias("place", "o"))
    return (ranked.select("asin", (F.col("place") + 1).alias("rank"), F.col("o.asin").alias("similar_asin"),
                          (F.lit(0.0) - F.col("o.least")).alias("score"))
            .join(items.select(F.col("asin").alias("similar_asin"), "title"), "similar_asin")
            .select("asin", "rank", "similar_asin", "title", "score"))
