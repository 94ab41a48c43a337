"""File sources and sinks: CSV, JSON lines, dated snapshots, SQL on files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_FORMAT = "dd-MM-yyyy"
SNAPSHOT_COLUMN = "snapshot"


# Values come back as written: edge spaces and line breaks stay, quotes are doubled, and an empty
# text is quoted while a null is not.
CSV_WRITE = {"escape": '"', "nullValue": "", "emptyValue": '""',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"escape": '"', "nullValue": "\x00", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, files: int | None = None, header: bool = True,
              options: dict[str, str] | None = None, keep_order: bool = False) -> None:
    """Overwrite ``path`` with CSV; ``files`` bounds the number of part files.

    The bound is applied with a shuffle so the work before the write keeps
    its parallelism; ``keep_order`` instead coalesces, which preserves the
    order of an already sorted (small) result. Nulls are written as empty fields.
    """
    if files:
        out = df.coalesce(files) if keep_order else df.repartition(files)
    else:
        out = df
    out.write.mode("overwrite").option("header", str(header).lower()).options(**{**CSV_WRITE, **(options or {})}).csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text of ``df`` holds a line break, so that its CSV must be read with ``line_breaks``."""
    texts = [F.col(f.name).rlike(r"[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(texts) and bool(df.agg(F.max(F.greatest(F.lit(False), *texts))).first()[0])


def read_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = True,
             drop_malformed: bool = False, schema: T.StructType | str | None = None,
             options: dict[str, str] | None = None, line_breaks: bool = False) -> DataFrame:
    """CSV as ``write_csv`` writes it. Malformed lines are kept with nulls unless
    ``drop_malformed`` is set. ``line_breaks`` is needed where texts hold them; a file is
    then read by one task, since it can't be split at any line."""
    reader = spark.read.option("header", str(header).lower()).option("multiLine", str(line_breaks).lower())
    reader = reader.option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer).lower())
    return reader.options(**{**CSV_READ, **(options or {})}).csv(path)


def write_dated_snapshots(df: DataFrame, root: str, date_col: str = "as_of",
                          fmt: str = "parquet", files_per_day: int | None = None) -> None:
    """One folder per day (``snapshot=dd-MM-yyyy``). Dynamic partition
    overwrite replaces only the days present in ``df``; other days stay.

    With ``files_per_day`` rows are first shuffled by (day, salt), so each day
    is written as at most that many files by as many tasks; a day holding a
    large share of the rows is still split across tasks.
    """
    out = df.withColumn(SNAPSHOT_COLUMN, F.date_format(F.col(date_col), SNAPSHOT_FORMAT))
    if files_per_day:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
        out = out.repartition(F.col(SNAPSHOT_COLUMN), salt)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SNAPSHOT_COLUMN).format(fmt).save(root))


def read_dated_snapshots(spark: SparkSession, root: str, date_col: str = "as_of",
                         fmt: str = "parquet", keep_name: bool = False) -> DataFrame:
    df = spark.read.format(fmt).load(root)
    return df if keep_name else df.drop(SNAPSHOT_COLUMN)


def snapshot_path(root: str, day) -> str:
    """Folder of one day's snapshot, named ``dd-MM-yyyy``."""
    return f"{root.rstrip('/')}/{day.strftime('%d-%m-%Y')}"


def sql_over_file(spark: SparkSession, fmt: str, path: str, columns: Sequence[str]) -> DataFrame:
    """Query a file directly by path in SQL (``SELECT ... FROM csv.`path```).

    For CSV there is no header or schema: columns are ``_c0, _c1, ...`` text and
    a header line is an ordinary row.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT {cols} FROM {fmt}.`{escaped}`")
