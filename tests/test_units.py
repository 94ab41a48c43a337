"""Hand-computed cases for scoring, ranking, parsing, similarity and rules."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from portico.functions.numbers import lenient_number
from portico.functions.text import extract_title, split_words
from portico.operators import funds as fops
from portico.operators import models as M
from portico.operators.cleaning import dedupe_by_key_agg, distinct_rows
from portico.operators.ranking import exact_quantiles, global_row_number, with_dense_rank
from portico.operators.similar import similar_items

GROWTH = "struct<`1y`:double,`3y`:double,`5y`:double,`7y`:double,`10y`:double>"


@pytest.mark.parametrize("fund,cat,aligned,expected", [
    ([9, 8, 7, 6, 5], [0, 0, 0, 0, 0], False, 1),
    ([0, 0, 0, 0, 0], [0, 0, 0, 0, 0], False, 10),
    ([1, 2, 3, 4, 5], [9, 9, 9, 9, 9], False, 14),
    ([5, 5, 5, 5, 5], [4, 4, 4, 4, 4], False, 6),
    ([5, 5, 5, 5, 5], [4, 4, 4, 4, 4], True, 5),
    ([None, float("nan"), 0, 0, 0], [0, 0, 0, 0, 0], False, 10),
])
def test_growth_score(spark, fund, cat, aligned, expected):
    df = spark.createDataFrame([(tuple(map(lambda x: None if x is None else float(x), fund)),
                                 tuple(float(x) for x in cat))], f"f {GROWTH}, c {GROWTH}")
    assert df.select(fops.growth_score("f", "c", aligned)).first()[0] == expected


def test_growth_score_from_json_any_field_order(spark, tmp_path):
    # JSON inference sorts fields (10y before 1y); the score reads fields by name.
    path = tmp_path / "funds.json"
    path.write_text(json.dumps({"f": {"1y": 9, "3y": 8, "5y": 7, "7y": 6, "10y": 5},
                                "c": {"1y": 0, "3y": 0, "5y": 0, "7y": 0, "10y": 0}}) + "\n")
    df = spark.read.json(str(path))
    assert df.select(fops.growth_score("f", "c")).first()[0] == 1


def test_dense_rank_descending_with_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 3), (4, None)], "id int, v int")
    got = {r.id: r.rank for r in with_dense_rank(df, "v", descending=True).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None}


def test_dense_rank_matches_window_on_many_values(spark):
    from pyspark.sql import Window
    df = spark.range(5000).select((F.col("id") % 97).alias("g"), ((F.col("id") * 7919) % 1013).alias("v"))
    got = with_dense_rank(df, "v", ["g"], rank_col="r")
    want = df.withColumn("w", F.dense_rank().over(Window.partitionBy("g").orderBy("v")))
    assert got.join(want, ["g", "v"]).where("r <> w").count() == 0


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(2000).select((F.col("id") % 3).alias("a"), F.col("id").cast("string").alias("k"))
    got = global_row_number(df, [F.col("a").desc(), F.col("k").asc()]).toPandas()
    want = got.sort_values(["a", "k"], ascending=[False, True]).reset_index(drop=True)
    assert list(want["row_number"]) == list(range(1, 2001))


def test_exact_quantiles_lower_rule(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 10, 10, 10, 11, 12, 30]], "v double")
    q = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.99]).first()["q"]
    assert q == [1.0, 2.0, 10.0, 30.0]


def test_lenient_number(spark):
    df = spark.createDataFrame([("--",), ("7.5",), ("42",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(lenient_number("t", "int")).collect()] == [0, 0, 42, 0, 0]


def test_split_words_single_space_keeps_empties(spark):
    df = spark.createDataFrame([("a  b",)], "t string")
    assert df.select(split_words(F.col("t"), single_space=True)).first()[0] == ["a", "", "b"]
    assert df.select(split_words(F.col("t"))).first()[0] == ["a", "b"]


def test_extract_title(spark):
    # Made-up passenger names for the test.
    df = spark.createDataFrame([("Smith, Mr. John",), ('Ode, Dona. "Ann"',), ("Nobody",)], "n string")
    assert [r[0] for r in df.select(extract_title(F.col("n"))).collect()] == ["Mr", "Dona", None]


def test_count_distinct_with_and_without_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    assert df.select(F.count_distinct("x")).first()[0] == 1
    assert df.distinct().count() == 2


def test_similar_items_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        vec = None if i % 17 == 0 else ([0.0] * 4 if i % 13 == 0 else rng.random(4).round(2).tolist())
        rows.append((f"A{i:03d}", "c1" if i % 2 else "c2", vec, f"t{i}"))
    rows.append(("A900", "c1", [0.5, 0.5, 0.5, 0.5], "dup"))
    rows.append(("A901", "c1", [0.5, 0.5, 0.5, 0.5], "dup"))
    items = spark.createDataFrame(rows, "asin string, main_cat string, model_factor array<float>, title string")
    got = {(r.asin, r.rank, r.similar_asin, round(r.score, 9))
           for r in similar_items(items, n=5, per_cell=7).collect()}
    want = set()
    for q in rows:
        if q[2] is None or not any(q[2]):
            continue
        scored = []
        for c in rows:
            if c[0] == q[0] or c[1] != q[1]:
                continue
            if c[2] is None or not any(c[2]):
                s = 0.0
            else:
                a, b = np.array(q[2], dtype=np.float32).astype(float), np.array(c[2], dtype=np.float32).astype(float)
                s = float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)) + 1
            scored.append((-round(s, 9), c[0]))
        for rank, (s, cid) in enumerate(sorted(scored)[:5], 1):
            want.add((q[0], rank, cid, -s))
    assert got == want


def test_dedupe_by_key_with_null_order_keeps_a_row(spark):
    df = spark.createDataFrame([("k", None, "a"), ("k", None, "b")], "key string, o int, val string")
    out = dedupe_by_key_agg(df, ["key"], [F.col("o")], ["val"]).collect()
    assert len(out) == 1 and out[0].val in {"a", "b"}


def test_distinct_rows_with_maps(spark):
    df = spark.createDataFrame([({"a": 1.0, "b": 2.0},), ({"b": 2.0, "a": 1.0},), ({},)],
                               "m map<string,double>")
    assert distinct_rows(df).count() == 2


def test_rule_augmented_predictions(spark):
    from pyspark.ml.regression import LinearRegression
    rows = [(float(x), 2.0 * x) for x in range(-5, 12)]
    df = M.assemble(spark.createDataFrame(rows, "x double, y double"), ["x"])
    rules = [("x", ">", 0, 1.0), ("x", ">", 5, 2.0), ("missing", "=", 1, 9.0)]
    model = M.RuleAugmentedEstimator(LinearRegression(labelCol="y"), rules).fit(df)
    test = M.assemble(spark.createDataFrame([(9.0, 0.0), (3.0, 0.0), (-1.0, 0.0)], "x double, y double"), ["x"])
    got = [(r.source, round(r.prediction, 6)) for r in model.transform(test).collect()]
    assert got == [("rule", 2.0), ("rule", 1.0), ("model", -2.0)]
    with pytest.raises(ValueError):
        M.RuleAugmentedEstimator(LinearRegression(labelCol="y"), [("x", "!=", 0, 1.0)]).fit(df)


PAGE = """<html><body><table id="risk-measures-table"><thead><tr><th>x</th><th>Mean</th></tr></thead>
<tbody><tr><td>Fund</td><td> 1.5 </td><td></td><td>--</td></tr><tr><td>Index</td></tr>
<tr><td>Category</td><td>
 2.5\t</td></tr></tbody></table></body></html>"""


def _listing_row(pos, fid, name, stars, title, code, expense, assets):
    img = f'<img src="/s.png" alt="{stars} star">' if stars is not None else ""
    return (f'<tr><td>{pos}</td><td><a href="https://x.example/funds/{fid}/slug">{name}</a></td>'
            f'<td>{img}</td><td>Growth</td><td><a title="{title}" href="/c/{code}">{code}</a></td>'
            f'<td>3y</td><td>{expense}</td><td>1.0</td><td>2.0</td><td>{assets}</td></tr>')


def test_keyed_upsert(spark):
    from portico.operators.cleaning import keyed_upsert
    current = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, note string")
    updates = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 30, 1)], "k string, v int, ver int")
    got = {r.k: (r.v, r.note, r.ver) for r in keyed_upsert(current, updates, ["k"], [F.col("ver")]).collect()}
    assert got == {"a": (1, "x", None), "b": (21, "y", 2), "c": (30, None, 1)}


def test_count_distinct_helper_and_array_ends(spark):
    from portico.functions.text import first_element, last_element
    from portico.operators.profiling import count_distinct
    df = spark.createDataFrame([(1,), (1,), (None,)], "x int")
    assert count_distinct(df, "x").first()[0] == 1
    assert count_distinct(df, "x", include_null=True).first()[0] == 2
    arrs = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "a array<string>")
    got = [(r[0], r[1]) for r in arrs.select(first_element(F.col("a")), last_element(F.col("a"))).collect()]
    assert got == [("a", "b"), ("", ""), ("", "")]


def test_bisecting_start_converges(spark):
    rows = [([float(i % 7), float(i % 3)],) for i in range(60)]
    df = spark.createDataFrame(rows, "f array<double>")
    out, centres = M.converged_kmeans(df, "f", 3, start="bisecting")
    pdf = out.toPandas()
    for c, g in pdf.groupby("cluster"):
        assert np.allclose(np.stack(g["f"].map(np.array)).mean(axis=0), centres[c])
