"""Fund snapshot jobs over ``fund_records``: scoring, ranking, bands, profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.functions.html import url_path_segment
from portico.functions.numbers import zero_if_missing
from portico.operators import funds as ops
from portico.operators.cleaning import fill_numeric_zero, flatten_structs
from portico.operators.extraction import RISK_FIELDS
from portico.operators.messages import json_messages
from portico.operators.overlap import most_overlapping
from portico.operators.profiling import correlation_long, negative_value_check
from portico.operators.ranking import exact_quantiles, with_dense_rank
from portico.operators.sampling import bernoulli_sample
from portico.plans.sqlparts import is_nan, trimmed, zero
from portico.session import ensure_checkpoint_dir, scratch_path
from portico.sources.files import (SNAPSHOT_COLUMN, read_dated_snapshots,
                                   write_dated_snapshots)
from portico.tables import read_table

FUND_TABLE = "fund_records"


def _growth_sql() -> str:
    f = [zero(f"fund_growth['{p}']") for p in ops.PERIODS]
    c = [zero(f"cat_growth['{p}']") for p in ops.PERIODS]
    pairs = [(f[0], f[4]), (f[1], c[0]), (f[2], c[1]), (f[3], c[2]), (f[4], c[3])]
    wins = " + ".join(f"(CASE WHEN {a} > {b} THEN 1 ELSE 0 END)" for a, b in pairs)
    trend = " + ".join(f"CAST(sign({f[i]} - {f[i + 1]}) AS INTEGER)" for i in range(4))
    return f"(10 - ({wins}) - ({trend}))"


def _ranking_sql(where: str = "", keep: str = "name, link, rating") -> str:
    desc = {"aaa_share": zero("credit_rating['AAA']"), "asset_value": zero("asset_value"),
            "sharpe": zero("fund_risk['sharpe']"), "alpha": zero("fund_risk['alpha']"),
            "mean": zero("fund_risk['mean']")}
    asc = {"expense_ratio": zero("expense_ratio"), "beta": zero("fund_risk['beta']"),
           "std_dev": zero("fund_risk['std_dev']")}
    measures = ", ".join(f"{e} AS {n}" for n, e in {**desc, **asc}.items())
    ranks = " + ".join(
        [f"dense_rank() OVER (PARTITION BY as_of ORDER BY {n} DESC)" for n in desc]
        + [f"dense_rank() OVER (PARTITION BY as_of ORDER BY {n} ASC)" for n in asc])
    risk = f"CASE WHEN {trimmed('risk')} = 'Low' THEN 1 ELSE 3 END"
    return f"""
WITH d AS (SELECT DISTINCT * FROM fund_records {where}),
m AS (SELECT as_of, {keep}, {_growth_sql()} + {risk} AS base, {measures} FROM d)
SELECT as_of, {keep}, CAST(base + {ranks} AS INTEGER) AS total_rank FROM m"""


# Composite per-day fund ranking (exact repeats once, missing numbers as 0).
FUND_RANKING_SQL = _ranking_sql() + "\nORDER BY as_of, total_rank, link, name"

# Growth penalty per distinct (as_of, link).
FUND_GROWTH_SCORE_SQL = f"""
SELECT DISTINCT as_of, link, CAST({_growth_sql()} AS INTEGER) AS growth_score FROM fund_records"""


def fund_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every fund on each snapshot day; lower total_rank is better."""
    records = read_table(spark, data_dir, FUND_TABLE)
    return ops.fund_ranking(records).orderBy("as_of", "total_rank", "link", "name")


def fund_growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth penalty (1 to 14) per fund and day."""
    records = read_table(spark, data_dir, FUND_TABLE)
    return records.select(
        "as_of", "link", ops.growth_score("fund_growth", "cat_growth").alias("growth_score")
    ).distinct()


def fund_asset_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of assets over the whole history, largest first, without a
    single-partition window."""
    rows = read_table(spark, data_dir, FUND_TABLE).select("as_of", "link", "asset_value").distinct()
    return with_dense_rank(rows, "asset_value", descending=True, rank_col="asset_rank")


# Global dense rank of assets, largest first.
FUND_ASSET_DENSE_RANK_SQL = """
WITH d AS (SELECT DISTINCT as_of, link, asset_value FROM fund_records)
SELECT as_of, link, asset_value,
  CASE WHEN asset_value IS NULL THEN NULL
       ELSE CAST(dense_rank() OVER (PARTITION BY asset_value IS NULL ORDER BY asset_value DESC) AS INTEGER) END
       AS asset_rank
FROM d"""


def quantile_bucket(value: Column, bounds: Column) -> Column:
    """Number of distinct boundaries strictly below the value."""
    return F.size(F.filter(F.array_distinct(bounds), lambda b: b < value)).cast("int")


def fund_asset_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-frequency buckets of asset value with exact boundaries."""
    rows = (read_table(spark, data_dir, FUND_TABLE).select("as_of", "link", "asset_value")
            .where(F.col("asset_value").isNotNull()).distinct())
    bounds = exact_quantiles(rows, "asset_value", [0.25, 0.5, 0.75])
    return rows.crossJoin(F.broadcast(bounds)).select(
        "as_of", "link", "asset_value", quantile_bucket(F.col("asset_value"), F.col("q")).alias("bucket"))


# Equal-frequency asset buckets from exact lower quartile boundaries.
FUND_ASSET_QUARTILES_SQL = """
WITH d AS (SELECT DISTINCT as_of, link, asset_value FROM fund_records WHERE asset_value IS NOT NULL),
c AS (SELECT asset_value, count(*) OVER (ORDER BY asset_value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER () AS n FROM d),
b AS (SELECT min(asset_value) FILTER (WHERE cum >= ceil(0.25::DECIMAL(10,4) * n)) AS b1,
             min(asset_value) FILTER (WHERE cum >= ceil(0.5::DECIMAL(10,4) * n)) AS b2,
             min(asset_value) FILTER (WHERE cum >= ceil(0.75::DECIMAL(10,4) * n)) AS b3 FROM c)
SELECT as_of, link, asset_value,
  CAST(len(list_filter(list_distinct([b1, b2, b3]), lambda x: x < asset_value)) AS INTEGER) AS bucket
FROM d, b"""


def _bands_base(records: DataFrame) -> DataFrame:
    return records.select(
        "as_of", "link", "risk",
        zero_if_missing("expense_ratio").alias("expense_ratio"),
        ops.credit_share("credit_rating", "AA").alias("aa_share"),
        ops.credit_share("credit_rating", "AAA").alias("aaa_share"))


def fund_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band, expense band and double-A credit band per fund row."""
    base = _bands_base(read_table(spark, data_dir, FUND_TABLE)).drop("aaa_share").distinct()
    return base.select("*", ops.risk_points("risk").alias("risk_band"),
                       ops.expense_band("expense_ratio").alias("expense_band"),
                       ops.aa_band("aa_share").alias("aa_band"))


# Risk, expense and double-A bands.
FUND_BANDS_SQL = f"""
WITH d AS (SELECT DISTINCT as_of, link, risk, {zero('expense_ratio')} AS expense_ratio,
                  {zero("credit_rating['AA']")} AS aa_share FROM fund_records)
SELECT as_of, link, risk, expense_ratio, aa_share,
  CASE WHEN {trimmed('risk')} = 'Low' THEN 1 ELSE 3 END AS risk_band,
  CASE WHEN expense_ratio <= 0.5 THEN 1 WHEN expense_ratio <= 1 THEN 2 WHEN expense_ratio <= 1.5 THEN 3 ELSE 4 END
    AS expense_band,
  CASE WHEN aa_share >= 80 THEN 4 WHEN aa_share > 50 THEN 5 ELSE 6 END AS aa_band
FROM d"""


def fund_band_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of triple-A share within each day's double-A band."""
    base = (_bands_base(read_table(spark, data_dir, FUND_TABLE))
            .select("as_of", "link", "aaa_share", "aa_share").distinct()
            .withColumn("aa_band", ops.aa_band("aa_share")))
    return with_dense_rank(base, "aaa_share", ["as_of", "aa_band"], descending=True,
                           rank_col="credit_rating_rank")


# Triple-A rank within (day, double-A band).
FUND_BAND_RANK_SQL = f"""
WITH d AS (SELECT DISTINCT as_of, link, {zero("credit_rating['AAA']")} AS aaa_share,
                  {zero("credit_rating['AA']")} AS aa_share FROM fund_records),
b AS (SELECT *, CASE WHEN aa_share >= 80 THEN 4 WHEN aa_share > 50 THEN 5 ELSE 6 END AS aa_band FROM d)
SELECT as_of, link, aaa_share, aa_share, aa_band,
  CAST(dense_rank() OVER (PARTITION BY as_of, aa_band ORDER BY aaa_share DESC) AS INTEGER) AS credit_rating_rank
FROM b"""


def fund_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct funds per category code and day, smallest first."""
    rows = read_table(spark, data_dir, FUND_TABLE).select("as_of", "link", "category_code").distinct()
    return (rows.groupBy("as_of", "category_code").agg(F.count(F.lit(1)).alias("funds"))
            .orderBy("funds", "as_of", "category_code"))


# Funds per category code and day.
FUND_CATEGORY_COUNTS_SQL = """
SELECT as_of, category_code, count(*) AS funds
FROM (SELECT DISTINCT as_of, link, category_code FROM fund_records) GROUP BY as_of, category_code"""


def fund_link_parts(spark: SparkSession, data_dir: str,
                    base: str = "https://www.fundlens.example") -> DataFrame:
    """Scheme, host, absolute link and fund id of each distinct link."""
    links = (read_table(spark, data_dir, FUND_TABLE).select("link")
             .where(F.col("link").isNotNull()).distinct())
    return links.select("link", *url_parts(F.col("link"), base))


def url_parts(link: Column, base: str) -> list[Column]:
    has_scheme = link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:")
    root = base.rstrip("/")
    absolute = F.when(has_scheme, link).when(link.startswith("/"), F.concat(F.lit(root), link)) \
        .otherwise(F.concat(F.lit(root + "/"), link))
    scheme = F.regexp_extract(absolute, r"^([a-zA-Z][a-zA-Z0-9+.-]*):", 1)
    host = F.lower(F.regexp_extract(absolute, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)", 1))
    return [absolute.alias("absolute_link"), F.when(scheme != "", scheme).alias("scheme"),
            F.when(host != "", host).alias("host"), url_path_segment(absolute, 2).alias("fund_id")]


def _link_parts_sql(base: str = "https://www.fundlens.example") -> str:
    from portico.plans.sqlparts import second_segment
    absolute = (f"CASE WHEN regexp_matches(link, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN link "
                f"WHEN starts_with(link, '/') THEN '{base}' || link ELSE '{base}/' || link END")
    return f"""
WITH l AS (SELECT DISTINCT link FROM fund_records WHERE link IS NOT NULL),
a AS (SELECT link, {absolute} AS absolute_link FROM l)
SELECT link, absolute_link,
  NULLIF(regexp_extract(absolute_link, '^([a-zA-Z][a-zA-Z0-9+.-]*):', 1), '') AS scheme,
  NULLIF(lower(regexp_extract(absolute_link, '^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
  {second_segment('absolute_link')} AS fund_id
FROM a"""


# Scheme, host, absolute link and fund id per distinct link.
FUND_LINK_PARTS_SQL = _link_parts_sql()


FUND_MEASURES = ["rating", "asset_value", "expense_ratio", "fund_growth.1y", "fund_growth.3y",
                 "fund_risk.mean", "fund_risk.std_dev", "fund_risk.sharpe", "fund_risk.beta",
                 "fund_risk.alpha"]


def fund_measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of fund measures, long form."""
    records = read_table(spark, data_dir, FUND_TABLE)
    return correlation_long(records, {m.replace(".", "_"): _path(m) for m in FUND_MEASURES})


def _path(dotted: str) -> Column:
    parts = dotted.split(".")
    col = F.col(parts[0])
    for p in parts[1:]:
        col = col.getField(p)
    return col


def _correlation_sql() -> str:
    names = [m.replace(".", "_") for m in FUND_MEASURES]
    exprs = []
    for m in FUND_MEASURES:
        parts = m.split(".")
        exprs.append(parts[0] if len(parts) == 1 else f"{parts[0]}['{parts[1]}']")
    clean = ", ".join(f"CASE WHEN {is_nan(e)} THEN NULL ELSE CAST({e} AS DOUBLE) END AS {n}"
                      for e, n in zip(exprs, names))
    pairs = []
    for a in names:
        for b in names:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            value = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                     f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
                     f"THEN {'1.0' if a == b else f'corr({a}, {b}) FILTER (WHERE {both})'} END")
            pairs.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM m")
    return f"WITH m AS (SELECT {clean} FROM fund_records)\n" + "\nUNION ALL ".join(pairs)


# Pearson correlation of every ordered pair of fund measures.
FUND_MEASURE_CORRELATION_SQL = _correlation_sql()


def fund_negative_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest value over every numeric fund measure and whether it is negative."""
    records = read_table(spark, data_dir, FUND_TABLE)
    cols = [F.col("rating"), F.col("asset_value"), F.col("expense_ratio")]
    for struct, fields in (("fund_growth", ops.PERIODS), ("cat_growth", ops.PERIODS),
                           ("fund_risk", RISK_FIELDS), ("category_risk", RISK_FIELDS)):
        cols += [F.col(struct).getField(f) for f in fields]
    return negative_value_check(records, cols)


def _all_measures_sql() -> list[str]:
    cols = ["rating", "asset_value", "expense_ratio"]
    for struct, fields in (("fund_growth", ops.PERIODS), ("cat_growth", ops.PERIODS),
                           ("fund_risk", RISK_FIELDS), ("category_risk", RISK_FIELDS)):
        cols += [f"{struct}['{f}']" for f in fields]
    return cols


# Smallest non-null, non-NaN measure value over all rows.
FUND_NEGATIVE_VALUE_CHECK_SQL = "WITH m AS (SELECT " + ", ".join(
    f"min(CASE WHEN {is_nan(c)} THEN NULL ELSE CAST({c} AS DOUBLE) END) AS m{i}"
    for i, c in enumerate(_all_measures_sql())) + " FROM fund_records), l AS (SELECT " + \
    "least(" + ", ".join(f"m{i}" for i in range(len(_all_measures_sql()))) + ") AS min_value FROM m)" + \
    " SELECT min_value, min_value < 0 AS has_negative FROM l"


def fund_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of fund rows (each row kept independently)."""
    return bernoulli_sample(read_table(spark, data_dir, FUND_TABLE), fraction, seed)


def fund_record_flatten(spark: SparkSession, data_dir: str,
                        map_keys: tuple[str, ...] = ("AAA", "AA")) -> DataFrame:
    """Nested fund records as flat columns; missing numbers become 0."""
    records = read_table(spark, data_dir, FUND_TABLE)
    return fill_numeric_zero(flatten_structs(records, map_keys={"credit_rating": list(map_keys)}))


def _flatten_sql() -> str:
    cols = ["as_of", "name", "link", "category", "category_code", "fund_house", "risk", "risk_grade",
            "return_grade", "coalesce(rating, 0) AS rating", "coalesce(asset_value, 0) AS asset_value",
            f"{zero('expense_ratio')} AS expense_ratio"]
    cols += [f"{zero(f'{s}[{chr(39)}{p}{chr(39)}]')} AS {s}_{p}" for s in ("fund_growth", "cat_growth")
             for p in ops.PERIODS]
    cols += [f"{zero(f'credit_rating[{chr(39)}{k}{chr(39)}]')} AS credit_rating_{k}" for k in ("AAA", "AA")]
    cols += ["top_holdings"]
    cols += [f"{zero(f'{s}[{chr(39)}{f}{chr(39)}]')} AS {s}_{f}" for s in ("fund_risk", "category_risk")
             for f in RISK_FIELDS]
    return "SELECT " + ", ".join(cols) + " FROM fund_records"


# Flat fund rows with missing numbers as 0.
FUND_RECORD_FLATTEN_SQL = _flatten_sql()


def fund_record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed UTF-8 JSON messages (key: fund id) for a message broker."""
    records = read_table(spark, data_dir, FUND_TABLE)
    return json_messages(
        records, url_path_segment(F.col("link"), 2),
        [F.date_format("as_of", "yyyy-MM-dd").alias("as_of"), "name", "category", "rating",
         "asset_value", "expense_ratio"])


def fund_top_by_rating(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per day, the n best funds by star rating, then total_rank."""
    ranked = ops.fund_ranking(read_table(spark, data_dir, FUND_TABLE))
    w = Window.partitionBy("as_of").orderBy(F.col("rating").desc(), "total_rank", "link", "name")
    return (ranked.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select("as_of", F.col("position").cast("int"), "name", "link", "rating", "total_rank"))


# Ten best funds per day by rating, then total_rank.
FUND_TOP_BY_RATING_SQL = f"""
WITH r AS ({_ranking_sql()}),
p AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY rating DESC, total_rank, link, name) AS position FROM r)
SELECT as_of, CAST(position AS INTEGER) AS position, name, link, rating, total_rank FROM p WHERE position <= 10"""


def dated_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fund records as one snapshot per day (twice, to show a rerun
    replaces rather than appends) and report the rows per snapshot read back."""
    records = read_table(spark, data_dir, FUND_TABLE)
    root = scratch_path(spark, "dated-snapshots")
    write_dated_snapshots(records, root, "as_of")
    write_dated_snapshots(records, root, "as_of")
    back = read_dated_snapshots(spark, root, "as_of", keep_name=True)
    return back.groupBy(F.col(SNAPSHOT_COLUMN).alias("snapshot")).agg(F.count(F.lit(1)).alias("row_count"))


# Rows per daily snapshot.
DATED_SNAPSHOT_WRITE_SQL = """
SELECT strftime(as_of, '%d-%m-%Y') AS snapshot, count(*) AS row_count FROM fund_records GROUP BY as_of"""


# The daily job's ranking of the latest day.
FUND_SNAPSHOT_ETL_SQL = "SELECT name, rating, total_rank FROM (" + _ranking_sql(
    "WHERE as_of = (SELECT max(as_of) FROM fund_records)") + ")"


def fund_house_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and fund house: distinct funds, their assets, and each house's
    share of the day's funds and assets. Grouping combines map-side, so a
    house holding a quarter of the funds is pre-aggregated before the shuffle."""
    rows = read_table(spark, data_dir, FUND_TABLE).select(
        "as_of", "fund_house", "link", F.coalesce("asset_value", F.lit(0)).alias("assets")).distinct()
    per_fund = rows.groupBy("as_of", "fund_house", "link").agg(F.max("assets").alias("assets"))
    houses = per_fund.groupBy("as_of", "fund_house").agg(
        F.count(F.lit(1)).alias("funds"), F.sum("assets").alias("assets"))
    days = houses.groupBy("as_of").agg(F.sum("funds").alias("_f"), F.sum("assets").alias("_a"))
    return houses.join(days, "as_of").select(
        "as_of", "fund_house", "funds", "assets",
        (F.col("funds") / F.col("_f")).alias("fund_share"),
        F.try_divide(F.col("assets").cast("double"), F.col("_a").cast("double")).alias("asset_share"))


# Funds and assets per fund house and day, with shares of the day.
FUND_HOUSE_CONCENTRATION_SQL = """
WITH r AS (SELECT DISTINCT as_of, fund_house, link, coalesce(asset_value, 0) AS assets FROM fund_records),
f AS (SELECT as_of, fund_house, link, max(assets) AS assets FROM r GROUP BY ALL),
h AS (SELECT as_of, fund_house, count(*) AS funds, sum(assets) AS assets FROM f GROUP BY ALL),
d AS (SELECT as_of, sum(funds) AS tf, sum(assets) AS ta FROM h GROUP BY as_of)
SELECT h.as_of, h.fund_house, h.funds, CAST(h.assets AS BIGINT) AS assets, h.funds / d.tf AS fund_share,
       CASE WHEN d.ta = 0 THEN NULL ELSE CAST(h.assets AS DOUBLE) / CAST(d.ta AS DOUBLE) END AS asset_share
FROM h JOIN d ON h.as_of = d.as_of"""


def fund_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each fund's total_rank from its previous snapshot day.

    A fund with several distinct rows on a day takes its best (lowest) rank.
    The window runs per fund over its own days, a small group."""
    ranked = ops.fund_ranking(read_table(spark, data_dir, FUND_TABLE))
    best = ranked.groupBy("link", "as_of").agg(F.min("total_rank").alias("total_rank"))
    w = Window.partitionBy("link").orderBy("as_of")
    return best.select(
        "link", "as_of", "total_rank",
        F.lag("as_of").over(w).alias("previous_as_of"),
        (F.col("total_rank") - F.lag("total_rank").over(w)).cast("int").alias("rank_change"))


# Day-over-day change of each fund's best total_rank.
FUND_RANK_MOVERS_SQL = f"""
WITH r AS ({_ranking_sql()}), b AS (SELECT link, as_of, min(total_rank) AS total_rank FROM r GROUP BY ALL)
SELECT link, as_of, total_rank, lag(as_of) OVER (PARTITION BY link ORDER BY as_of) AS previous_as_of,
       CAST(total_rank - lag(total_rank) OVER (PARTITION BY link ORDER BY as_of) AS INTEGER) AS rank_change
FROM b"""


def fund_category_rank_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and category code: funds ranked, lowest, median (exact, lower)
    and highest total_rank, to compare how categories fare in the ranking."""
    ensure_checkpoint_dir(spark)
    # The ranking feeds several aggregations; a reliable checkpoint in the
    # shared folder computes it once and cuts the lineage.
    ranked = ops.rank_flat(ops.flat_records(read_table(spark, data_dir, FUND_TABLE)),
                           keep=["name", "link", "rating", "category_code"]).checkpoint(eager=True)
    keys = ["as_of", "category_code"]
    stats = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("funds"), F.min("total_rank").alias("best"),
                                      F.max("total_rank").alias("worst"))
    median = exact_quantiles(ranked, "total_rank", [0.5], by=keys).select(
        *keys, F.col("q")[0].cast("int").alias("median"))
    return stats.join(median, [stats[k].eqNullSafe(median[k]) for k in keys]).select(
        *[stats[k] for k in keys], "funds", "best", "median", "worst")


# Spread of total_rank per day and category code.
FUND_CATEGORY_RANK_SPREAD_SQL = f"""
WITH r AS ({_ranking_sql(keep="category_code")}),
o AS (SELECT *, row_number() OVER (PARTITION BY as_of, category_code ORDER BY total_rank) AS pos,
             count(*) OVER (PARTITION BY as_of, category_code) AS n FROM r)
SELECT as_of, category_code, max(n) AS funds, min(total_rank) AS best,
       CAST(min(total_rank) FILTER (WHERE pos >= ceil(0.5 * n)) AS INTEGER) AS median, max(total_rank) AS worst
FROM o GROUP BY as_of, category_code"""


def fund_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each fund was ranked and the spread of its best rank a day."""
    ranked = ops.fund_ranking(read_table(spark, data_dir, FUND_TABLE))
    best = ranked.groupBy("link", "as_of").agg(F.min("total_rank").alias("total_rank"))
    return best.groupBy("link").agg(F.count(F.lit(1)).alias("days_ranked"),
                                    F.stddev_samp("total_rank").alias("total_rank_stddev"))


# Ranked days and the sample standard deviation of the best rank per fund.
FUND_RANK_STABILITY_SQL = f"""
WITH r AS ({_ranking_sql()}), b AS (SELECT link, as_of, min(total_rank) AS total_rank FROM r GROUP BY ALL)
SELECT link, count(*) AS days_ranked, stddev_samp(total_rank) AS total_rank_stddev FROM b GROUP BY link"""


def fund_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a fund's rating, risk and grades stayed the same.

    The greatest state of a day counts, picked before rows are shuffled; the
    windows run over one fund's days. Missing days end no period."""
    state = F.struct("rating", F.regexp_replace("risk", r"^\s+|\s+$", "").alias("risk"), "risk_grade", "return_grade")
    days = read_table(spark, data_dir, FUND_TABLE).groupBy("link", "as_of").agg(F.max(state).alias("state"))
    order = Window.partitionBy("link").orderBy("as_of")
    before = F.lag("state").over(order)
    changes = days.withColumn("changed", before.isNull() | ~F.col("state").eqNullSafe(before)).where("changed")
    return changes.select("link", F.col("as_of").alias("valid_from"), F.lead("as_of").over(order).alias("valid_to"),
                          "state.*")


# One row per fund and unbroken run of equal states.
FUND_CHANGE_HISTORY_SQL = r"""
WITH s AS (SELECT link, as_of, rating, regexp_replace(risk, '^\s+|\s+$', '', 'g') AS risk, risk_grade, return_grade
           FROM fund_records),
d AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY link, as_of
      ORDER BY rating DESC, risk DESC, risk_grade DESC, return_grade DESC) = 1),
c AS (SELECT *, lag((rating, risk, risk_grade, return_grade)) OVER (PARTITION BY link ORDER BY as_of)
             IS DISTINCT FROM (rating, risk, risk_grade, return_grade) AS changed FROM d)
SELECT link, as_of AS valid_from, lead(as_of) OVER (PARTITION BY link ORDER BY as_of) AS valid_to,
       rating, risk, risk_grade, return_grade FROM c WHERE changed"""


def fund_holdings_overlap(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per day and fund, the other funds that hold most of the same securities."""
    held = read_table(spark, data_dir, FUND_TABLE).select("as_of", "link", F.explode("top_holdings").alias("holding"))
    funds = held.where("holding IS NOT NULL").groupBy("as_of", "link").agg(F.collect_set("holding").alias("items"))
    return most_overlapping(funds, "as_of", "link", n).withColumnRenamed("other", "other_link")


# Five funds per day and fund whose distinct holdings overlap most.
FUND_HOLDINGS_OVERLAP_SQL = """
WITH h AS (SELECT DISTINCT as_of, link, unnest(top_holdings) AS holding FROM fund_records),
k AS (SELECT * FROM h WHERE holding IS NOT NULL),
s AS (SELECT as_of, link, count(*) AS size FROM k GROUP BY ALL),
p AS (SELECT a.as_of, a.link, b.link AS other_link, count(*) AS shared
      FROM k a JOIN k b ON a.as_of = b.as_of AND a.holding = b.holding AND a.link <> b.link GROUP BY ALL),
o AS (SELECT p.*, shared / (a.size + b.size - shared) AS overlap FROM p
      JOIN s a ON a.as_of = p.as_of AND a.link = p.link JOIN s b ON b.as_of = p.as_of AND b.link = p.other_link)
SELECT as_of, link, CAST(row_number() OVER (PARTITION BY as_of, link ORDER BY overlap DESC, other_link) AS INTEGER) AS rank,
       other_link, shared, overlap FROM o QUALIFY rank <= 5"""
