"""Shared fixtures: a local session, the test-data folders and a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from portico.session import build_session

TABLES = ["fund_pages", "fund_records", "patients", "passengers", "headlines", "products",
          "product_ratings", "product_vectors", "feed_messages", "text_lines", "game_sales",
          "auction_bids"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="portico-test-ckpt-")
    session = build_session("portico-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        v = v.tolist() if hasattr(v, "tolist") else v
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def sql_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    res = con.execute(sql)
    return [c[0] for c in res.description], [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_matches_sql(df, data_dir: str, sql: str):
    cols, expected = sql_rows(data_dir, sql)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == cols
    assert sorted(got, key=_key) == sorted(expected, key=_key)
