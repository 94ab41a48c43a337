"""Property checks of the bucketed ranking helpers against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from portico.operators.ranking import exact_quantiles, global_row_number, with_dense_rank

values = st.lists(st.one_of(st.none(), st.integers(-5, 40).map(float), st.just(float("nan"))),
                  min_size=1, max_size=80)
groups = st.lists(st.sampled_from(["a", "b", None]), min_size=80, max_size=80)


def _order_key(v: float):
    # Spark orders NaN above every other double.
    return (1, 0.0) if math.isnan(v) else (0, v)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, grp=groups, desc=st.booleans())
def test_dense_rank_matches_brute_force(spark, vals, grp, desc):
    rows = [(i, grp[i], v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r.id: r.r for r in with_dense_rank(df, "v", ["g"], descending=desc, rank_col="r", buckets=4).collect()}
    for i, g, v in rows:
        if v is None:
            assert got[i] is None
            continue
        distinct = {_order_key(x) for _, h, x in rows if h == g and x is not None}
        ordered = sorted(distinct, reverse=desc)
        assert got[i] == ordered.index(_order_key(v)) + 1


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=st.lists(st.integers(-20, 20).map(float), min_size=1, max_size=60))
def test_exact_quantiles_match_definition(spark, vals):
    probs = [0.01, 0.1, 0.25, 0.5, 0.75, 0.99]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", probs).first()["q"]
    s = sorted(vals)
    n = len(s)
    for p, q in zip(probs, got):
        k = max(1, math.ceil(round(p * n, 9)))
        assert q == s[k - 1]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.integers(0, 3), st.text("ab", max_size=3)), min_size=1, max_size=60, unique=True))
def test_global_row_number_follows_order(spark, keys):
    df = spark.createDataFrame(keys, "a int, b string")
    got = [(r.a, r.b) for r in global_row_number(df, [F.col("a").desc(), F.col("b").asc()]).orderBy("row_number").collect()]
    assert got == sorted(keys, key=lambda t: (-t[0], t[1]))
