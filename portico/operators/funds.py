"""Fund scoring: growth penalty, bands and the composite per-day ranking.

Lower scores are better throughout. Missing or NaN numbers count as 0, as in
the scraped snapshots the jobs receive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.functions.numbers import zero_if_missing
from portico.operators.cleaning import distinct_rows, fill_numeric_zero, flatten_structs
from portico.operators.ranking import dense_rank_table
from portico.session import ensure_checkpoint_dir

# Trailing-return periods of the growth structs, shortest first.
PERIODS = ["1y", "3y", "5y", "7y", "10y"]

# Risk labels that earn the low-risk score; anything else scores the fallback.
RISK_POINTS = {"Low": 1}
RISK_FALLBACK = 3

# Ranked criteria of the composite score: value expression name -> descending?
DESCENDING_CRITERIA = ["aaa_share", "asset_value", "sharpe", "alpha", "mean"]
ASCENDING_CRITERIA = ["expense_ratio", "beta", "std_dev"]


def growth_from_columns(f: list[Column], c: list[Column], aligned: bool = False) -> Column:
    """Growth penalty from five fund and five category returns (1y..10y)."""
    f = [zero_if_missing(x) for x in f]
    c = [zero_if_missing(x) for x in c]
    if aligned:
        pairs = list(zip(f, c))
    else:
        pairs = [(f[0], f[4]), (f[1], c[0]), (f[2], c[1]), (f[3], c[2]), (f[4], c[3])]
    wins = sum(F.when(a > b, 1).otherwise(0) for a, b in pairs)
    trend = sum(F.signum(f[i] - f[i + 1]).cast("int") for i in range(4))
    return (F.lit(10) - wins - trend).cast("int")


def growth_score(fund: Column | str, category: Column | str, aligned: bool = False) -> Column:
    """Growth penalty from 1 to 14 (integer); lower is better.

    wins counts the fund's 1y return beating its own 10y, and its 3y, 5y, 7y
    and 10y returns beating the category's 1y, 3y, 5y and 7y returns; trend
    adds the signs of consecutive fund-return differences. With
    ``aligned=True`` every fund period is compared with the same category
    period instead.
    """
    fund = F.col(fund) if isinstance(fund, str) else fund
    category = F.col(category) if isinstance(category, str) else category
    return growth_from_columns([fund.getField(p) for p in PERIODS],
                               [category.getField(p) for p in PERIODS], aligned)


def risk_points(risk: Column | str, points: dict[str, int] | None = None,
                fallback: int = RISK_FALLBACK) -> Column:
    """Points for a risk label after trimming white space (case-sensitive)."""
    risk = F.col(risk) if isinstance(risk, str) else risk
    label = F.regexp_replace(risk, r"^\s+|\s+$", "")
    expr = None
    for name, pts in (points or RISK_POINTS).items():
        expr = (F.when(label == name, pts) if expr is None else expr.when(label == name, pts))
    return (expr.otherwise(fallback) if expr is not None else F.lit(fallback)).cast("int")


def expense_band(expense: Column | str) -> Column:
    """1 up to 0.5, 2 up to 1, 3 up to 1.5, else 4; missing counts as 0."""
    e = zero_if_missing(expense)
    return (F.when(e <= 0.5, 1).when(e <= 1.0, 2).when(e <= 1.5, 3).otherwise(4)).cast("int")


def aa_band(aa_share: Column | str) -> Column:
    """4 from 80 up, 5 above 50, else 6; missing counts as 0."""
    a = zero_if_missing(aa_share)
    return (F.when(a >= 80, 4).when(a > 50, 5).otherwise(6)).cast("int")


def credit_share(credit_rating: Column | str, grade: str) -> Column:
    """Share of one grade in the credit map, 0 when absent, null or NaN."""
    m = F.col(credit_rating) if isinstance(credit_rating, str) else credit_rating
    return zero_if_missing(F.try_element_at(m, F.lit(grade)))


# Credit grades that become flat columns of a fund row.
CREDIT_KEYS = ["AAA", "AA"]


def flat_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Fund rows with nested fields as ``parent_child`` columns and missing
    numbers as 0 (exact repeats dropped first when ``distinct``)."""
    rows = distinct_rows(records) if distinct else records
    return fill_numeric_zero(flatten_structs(rows, map_keys={"credit_rating": CREDIT_KEYS}))


def rank_flat(flat: DataFrame, by: Sequence[str] = ("as_of",),
              keep: Sequence[str] = ("name", "link", "rating")) -> DataFrame:
    """Add ``total_rank`` to flattened, zero-filled fund rows (one output row per
    input row); ``keep`` columns are carried through.

    total_rank = growth score + risk points + descending dense ranks of AAA
    share, assets, Sharpe, alpha and mean + ascending dense ranks of expense
    ratio, beta and standard deviation, all within ``by`` (the day).

    The scored rows get a number and are stored once. Only number, day, criterion
    and value are exploded, one narrow row per criterion (descending ones negated);
    all are ranked together in range buckets, so a large day spreads over many tasks,
    and the sums of ranks join the rows by number. Those joins are sort-merge joins:
    Spark takes exploded rows for a small table that it could broadcast.
    """
    by, keep = list(by), [c for c in keep if c not in by]
    measures = {
        "aaa_share": "credit_rating_AAA", "asset_value": "asset_value",
        "expense_ratio": "expense_ratio", "sharpe": "fund_risk_sharpe",
        "alpha": "fund_risk_alpha", "mean": "fund_risk_mean", "beta": "fund_risk_beta",
        "std_dev": "fund_risk_std_dev"}
    base = (growth_from_columns([F.col(f"fund_growth_{p}") for p in PERIODS],
                                [F.col(f"cat_growth_{p}") for p in PERIODS])
            + risk_points("risk"))
    ensure_checkpoint_dir(flat.sparkSession)
    criteria = DESCENDING_CRITERIA + ASCENDING_CRITERIA
    values = F.array(*[F.struct(F.lit(n).alias("criterion"), zero_if_missing(measures[n]).cast("double").alias("value"))
                       for n in criteria])
    signed = F.transform(values, lambda e: F.struct(e["criterion"], F.when(
        e["criterion"].isin(DESCENDING_CRITERIA), -e["value"]).otherwise(e["value"]).alias("value")))
    scored = flat.select(*by, *keep, base.alias("_base"), signed.alias("_values")).checkpoint().withColumn(
        "_row", F.monotonically_increasing_id())
    entries = scored.select("_row", *by, F.inline("_values"))
    ranks = dense_rank_table(entries, "value", by + ["criterion"], rank_col="_rank")
    sums = entries.join(ranks.hint("merge"), by + ["criterion", "value"]).groupBy("_row").agg(F.sum("_rank").alias("_ranks"))
    return scored.join(sums.hint("merge"), "_row").select(*by, *keep, (F.col("_base") + F.col("_ranks")).cast("int").alias("total_rank"))


def fund_ranking(records: DataFrame, by: Sequence[str] = ("as_of",)) -> DataFrame:
    """Composite rank per snapshot day: ``(as_of, name, link, rating, total_rank)``.

    Exact repeated rows count once; missing or NaN numbers count as 0.
    """
    return rank_flat(flat_records(records), by)
