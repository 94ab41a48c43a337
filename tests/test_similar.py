"""Pruned similarity search: the same results as comparing all pairs, with fewer pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from portico.operators.similar import meetings, place, similar_items, within_reach


def clustered(clusters: int, each: int, seed: int = 5) -> np.ndarray:
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(clusters, 12))
    return np.repeat(centres, each, axis=0) + chance.normal(scale=0.02, size=(clusters * each, 12))


@pytest.mark.parametrize("per_part", [20, 1 << 17])
def test_many_cells_copies_and_odd_vectors(spark, per_part):
    vectors = [v.tolist() for v in clustered(12, 10)]
    vectors += [vectors[3]] * 15 + [None, [0.0] * 12, [float("nan")] * 12, [1.0, 2.0], [2.0, 1.0]]
    rows = [(f"A{i:03}", "few" if i % 40 == 0 else "many", v, f"t{i}") for i, v in enumerate(vectors)]
    items = spark.createDataFrame(rows, "asin string, main_cat string, model_factor array<double>, title string")
    got = {(r.asin, r.rank): (r.similar_asin, r.title, round(r.score, 9)) for r in similar_items(items, 4, per_cell=8, per_part=per_part).collect()}

    def usable(v):
        return v is not None and np.isfinite(v).all() and np.any(v)

    want = {}
    for asin, category, v, _ in rows:
        if not usable(v):
            continue
        scored = sorted(
            (-round(float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)) + 1, 9) if usable(w) and len(w) == len(v)
             else 0.0, other, title) for other, c, w, title in rows if c == category and other != asin)
        want |= {(asin, k + 1): (other, title, -score) for k, (score, other, title) in enumerate(scored[:4])}
    assert got == want


def cells_compared(clusters: int) -> int:
    """Cells beyond their own that vectors must look at for their 30 best, with 20 vectors in each cluster."""
    units = clustered(clusters, 20)
    units /= np.linalg.norm(units, axis=1)[:, None]
    shapes = pd.DataFrame({"main_cat": "c", "length": 12, "chunk": 0, "shape": [f"{i:05}" for i in range(len(units))],
                           "unit": list(units)})
    pivots = shapes.iloc[::20][["unit"]].assign(cell=range(clusters))
    placed = place(shapes, pivots)
    cells = pivots.merge(placed.groupby("cell")["near"].min().reset_index(), on="cell")
    scores = units @ units.T + 1
    return len(within_reach(placed.assign(reached=np.sort(scores, axis=1)[:, -30]), cells))


def test_compared_cells_follow_the_number_of_items():
    """Four times the items need about four times the comparisons, not sixteen times."""
    few, many = cells_compared(25), cells_compared(100)
    assert 0 < many < 6 * few


def test_vectors_move_once_for_each_part_not_for_each_cell(spark):
    """Made-up vectors in 50 cells of 10 that may all need each other; each part holds 250."""
    rows = [("c", 2, f"{i:03}", [1.0, 0.0], i % 50, 1.0) for i in range(500)]
    placed = spark.createDataFrame(rows, "main_cat string, length int, shape string, unit array<double>, cell long, near double")
    searching, others = meetings(placed, per_part=250)
    assert searching.count() == others.count() == 2 * len(rows)
    assert others.select("cell", "part").distinct().count() == 50


def test_no_items(spark):
    items = spark.createDataFrame([], "asin string, main_cat string, model_factor array<float>, title string")
    assert similar_items(items).count() == 0
