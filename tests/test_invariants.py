"""Queries without a SQL statement: brute force, round trips and bounds."""

from __future__ import annotations

import json
import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from portico.plans import funds, products
from portico.tables import read_table


def _within(count: int, n: int, f: float) -> bool:
    return abs(count - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_fund_sample_is_a_bounded_sub_multiset(spark, sf001):
    src = read_table(spark, sf001, "fund_records")
    sample = funds.fund_sample(spark, sf001)
    assert sample.columns == src.columns
    n, k = src.count(), sample.count()
    assert _within(k, n, 0.1)
    assert sorted(map(str, funds.fund_sample(spark, sf001).collect())) == sorted(map(str, sample.collect()))
    cols = ["as_of", "name", "link", "rating", "asset_value"]
    assert sample.select(cols).exceptAll(src.select(cols)).count() == 0


def test_fund_messages_round_trip(spark, sf001):
    rows = funds.fund_record_messages(spark, sf001).limit(200).collect()
    for r in rows:
        body = json.loads(bytes(r.value).decode("utf-8"))
        assert set(body) <= {"as_of", "name", "category", "rating", "asset_value", "expense_ratio"}
        assert {"as_of", "name"} <= set(body)
        assert bytes(r.key).decode("utf-8").startswith("F")


def _assert_converged(rows: pd.DataFrame, feats: np.ndarray) -> None:
    centres = {c: np.array(v) for c, v in zip(rows["cluster"], rows["centre"])}
    assert len(centres) <= 3
    for c, centre in centres.items():
        members = feats[rows["cluster"].to_numpy() == c]
        assert np.allclose(members.mean(axis=0), centre, rtol=1e-4, atol=1e-6)
    ids = sorted(centres)
    mat = np.stack([centres[c] for c in ids])
    d = ((feats[:, None, :] - mat[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(feats)), [ids.index(c) for c in rows["cluster"]]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-9)


def test_product_vector_clusters_converged(spark, sf001):
    out = products.product_vector_clusters(spark, sf001).toPandas()
    vecs = products._upserted(spark, sf001).toPandas().set_index("asin")
    feats = np.stack([np.array(vecs.loc[a, "model_factor"], dtype=float) for a in out["asin"]])
    _assert_converged(out, feats)


def test_als_invariants(spark, sf001, caplog):
    with caplog.at_level(logging.INFO, "portico"):
        published = products.als_item_factors_publish(spark, sf001).toPandas()
    assert published["asin"].is_unique
    assert all(len(v) == 25 and min(v) >= 0 for v in published["model_factor"])
    assert published["model_timestamp"].nunique() == 1
    [rmse] = [r.args[0] for r in caplog.records if "training RMSE" in r.msg]
    ratings = products.rating_ingest(spark, sf001).agg(F.stddev_pop("rating")).first()[0]
    assert 0 < rmse < ratings
    split = {r.split: r for r in products.als_rating_rmse(spark, sf001).collect()}
    assert split["train"].cold_start == 0 and split["test"].rmse < 1.5
    assert split["train"].rmse <= split["test"].rmse + 0.05


def test_vector_catalog_counts(spark, sf001):
    r = products.vector_catalog_counts(spark, sf001).first()
    assert r.after == products.vector_catalog_upsert(spark, sf001).count() and r.before >= r.after


def test_similar_products_brute_force(spark, sf001):
    got = products.similar_products(spark, sf001).toPandas()
    items = products._items(spark, sf001).toPandas()
    for cat, g in list(items.groupby("main_cat"))[:3]:
        g = g.reset_index(drop=True)
        for _, q in g.head(15).iterrows():
            qv = q.model_factor
            if qv is None or not np.any(np.asarray(qv) != 0):
                assert (got["asin"] != q.asin).all()
                continue
            qv = np.asarray(qv, float)
            scored = []
            for _, c in g.iterrows():
                if c.asin == q.asin:
                    continue
                cv = c.model_factor
                ok = cv is not None and len(cv) == len(qv) and np.any(np.asarray(cv) != 0)
                s = float(qv @ np.asarray(cv, float) / np.linalg.norm(qv) / np.linalg.norm(cv)) + 1 if ok else 0.0
                scored.append((-round(s, 9), c.asin))
            want = [a for _, a in sorted(scored)[:10]]
            mine = got[got["asin"] == q.asin].sort_values("rank")["similar_asin"].tolist()
            assert mine == want
