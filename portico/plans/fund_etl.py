"""Daily fund ranking batch job.

Run standalone with a JSON config naming the source and target::

    spark-submit portico/plans/fund_etl.py --config etl.json

``{"source": "<fund snapshots: parquet or JSON lines>", "format": "parquet",
"target": "<output root>", "as_of": "2026-03-30"}`` (``as_of`` optional: the
latest day in the source). The day's rows are read, exact repeats dropped,
structs and chosen map keys flattened to columns, missing numbers set to 0,
funds ranked, and the ranking written as one CSV file with a header into
``<target>/dd-MM-yyyy``, replacing an earlier run of that day.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.operators import funds as ops
from portico.session import build_session, scratch_path
from portico.sources.files import read_csv, snapshot_path, write_csv
from portico.tables import table_path

GROWTH = T.StructType([T.StructField(p, T.DoubleType()) for p in ops.PERIODS])
RISK = T.StructType([T.StructField(f, T.DoubleType())
                     for f in ["mean", "std_dev", "sharpe", "sortino", "beta", "alpha"]])
# Declared schema of a daily fund snapshot (JSON lines or Parquet).
FUND_RECORD_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()), T.StructField("name", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("category_code", T.StringType()), T.StructField("fund_house", T.StringType()),
    T.StructField("risk", T.StringType()), T.StructField("risk_grade", T.StringType()),
    T.StructField("return_grade", T.StringType()), T.StructField("rating", T.IntegerType()),
    T.StructField("asset_value", T.LongType()), T.StructField("expense_ratio", T.DoubleType()),
    T.StructField("fund_growth", GROWTH), T.StructField("cat_growth", GROWTH),
    T.StructField("credit_rating", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("top_holdings", T.ArrayType(T.StringType())),
    T.StructField("fund_risk", RISK), T.StructField("category_risk", RISK),
])


def read_snapshots(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.schema(FUND_RECORD_SCHEMA)
    if fmt == "json":
        return reader.option("allowNonNumericNumbers", "true").json(source)
    return spark.read.format(fmt).load(source)


def transform(day_rows: DataFrame) -> DataFrame:
    """(name, rating, total_rank) ordered by total_rank, from one day's rows."""
    ranked = ops.rank_flat(ops.flat_records(day_rows), by=["as_of"], keep=["name", "rating", "link"])
    return ranked.orderBy("total_rank", "link", "name").select("name", "rating", "total_rank")


def run(spark: SparkSession, source: str, target: str, as_of: dt.date | None = None,
        fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Rank one day's funds and write them as a single CSV file with a header.

    Returns the written rows read back and the output folder.
    """
    records = read_snapshots(spark, source, fmt)
    if as_of is None:
        as_of = records.agg(F.max("as_of")).first()[0]
    day = records.where(F.col("as_of") == F.lit(as_of))
    out = snapshot_path(target, as_of)
    write_csv(transform(day), out, files=1, header=True, keep_order=True)
    schema = "name string, rating int, total_rank int"
    return read_csv(spark, out, header=True, schema=schema, line_breaks=True), out


def run_from_config(spark: SparkSession, config_path: str) -> tuple[DataFrame, str]:
    with open(config_path, encoding="utf-8") as fh:
        conf = json.load(fh)
    as_of = dt.date.fromisoformat(conf["as_of"]) if conf.get("as_of") else None
    return run(spark, conf["source"], conf["target"], as_of, conf.get("format", "parquet"))


def fund_snapshot_etl(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily job over ``fund_records`` of a data folder (latest day by default)."""
    rows, _ = run(spark, table_path(data_dir, "fund_records"), scratch_path(spark, "fund-etl"), as_of)
    return rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--config", required=True, help="JSON file with source, target, as_of")
    args = parser.parse_args(argv)
    spark = build_session("fund-etl")
    _, out = run_from_config(spark, args.config)
    print(out)


if __name__ == "__main__":
    main()
