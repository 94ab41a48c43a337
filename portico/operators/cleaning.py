"""Row cleaning: map-safe distinct, struct flattening, filling and dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.functions.numbers import zero_if_missing

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows, also for frames with map columns.

    Spark cannot compare maps, so each map is swapped for its entries sorted by
    key for the duplicate check and rebuilt afterwards.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.distinct()
    swapped = df.select(*[F.array_sort(F.map_entries(c)).alias(c) if c in maps else F.col(c)
                          for c in df.columns]).distinct()
    return swapped.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c)
                            for c in df.columns])


def flatten_structs(df: DataFrame, sep: str = "_",
                    map_keys: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Nested struct fields become ``parent_child`` columns in one projection.

    ``map_keys`` names, per map column, the keys that become ``map_key``
    columns (null when the key is absent). Arrays stay as they are.
    """
    map_keys = map_keys or {}
    cols: list[Column] = []

    def walk(prefix: str, path: Column, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(f"{prefix}{sep}{field.name}", path.getField(field.name), field.dataType)
        else:
            cols.append(path.alias(prefix))

    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            walk(field.name, F.col(field.name), field.dataType)
        elif isinstance(field.dataType, T.MapType) and field.name in map_keys:
            for key in map_keys[field.name]:
                cols.append(F.try_element_at(F.col(field.name), F.lit(key))
                            .alias(f"{field.name}{sep}{key}"))
        elif isinstance(field.dataType, T.MapType):
            continue
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def fill_numeric_zero(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Null or NaN in numeric columns becomes 0, keeping each column's type."""
    names = set(subset) if subset is not None else None
    out = []
    for f in df.schema.fields:
        if is_numeric(f.dataType) and (names is None or f.name in names):
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                out.append(zero_if_missing(f.name).cast(f.dataType).alias(f.name))
            else:
                out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def dedupe_by_key_agg(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      cols: Sequence[str]) -> DataFrame:
    """One row per key via ``max_by`` on a struct of the ordering values.

    This is a hash aggregate with map-side partial results, so a key holding
    a large share of rows is combined before the shuffle. ``order`` are
    columns whose greatest struct wins; nulls inside the struct sort first, so
    pass ``F.col(c).isNotNull()`` before a column to put nulls last.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")


def keyed_upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[Column] | None = None) -> DataFrame:
    """Merge ``updates`` into ``current`` by key.

    Updates are first reduced to one row per key (the greatest ``order``
    wins; required when keys repeat). A matched key takes the update's values
    for the columns the update carries and keeps its own for the others;
    unknown keys are inserted (missing columns null); untouched keys stay.
    The result is meant to be written as a new version, never over ``current``.
    """
    keys = list(keys)
    upd_cols = [c for c in updates.columns if c not in keys]
    if order is not None:
        updates = dedupe_by_key_agg(updates, keys, order, upd_cols)
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in upd_cols],
                       F.lit(True).alias("_u_present"))
    merged = current.join(u, keys, "full")
    cols = []
    for c in current.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in upd_cols:
            cols.append(F.when(F.col("_u_present"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    extra = [F.col(f"_u_{c}").alias(c) for c in upd_cols if c not in current.columns]
    return merged.select(*cols, *extra)
