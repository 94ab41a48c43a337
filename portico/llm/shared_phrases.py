"""Which phrases of a corpus occur in more than one place.

Documents are dealt into shards. Each shard sends the distinct hashes of its
phrases, cut to 32 bits and packed by range, to the task of that range, which
sends back those that others have too. A few bytes a phrase are moved, a
phrase of very many documents counts once per shard, and no task sees more than
one range. A rare chance match of cut hashes only adds a phrase to look at.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHRASES = "cell int, shard int, once binary, more binary"
SHARED = "shard int, cell int, keys binary"


def shard_count(docs: DataFrame) -> int:
    """One shard per shuffle partition, a number that is set to suit the data."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_range(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Range number and 32-bit key of 64-bit hashes."""
    low = hashes & np.uint64(0xFFFFFFFF)
    return (low * np.uint64(cells) >> np.uint64(32)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def shared_phrases(sharded: DataFrame, phrases: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Packed keys of the phrases of each shard that occur more than once.

    ``sharded`` has a column ``shard``; ``phrases(table)`` gives the hashes of a
    shard's phrases, a phrase as often as it should count. Read the result with
    ``is_shared``.
    """
    cells = shard_count(sharded)

    def send(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(phrases(table), return_counts=True)
        cell, key = to_range(hashes, cells)
        order = np.lexsort((key, cell))
        cell, key, often = cell[order], key[order], counts[order] > 1
        found, begin = np.unique(cell, return_index=True)
        end = np.append(begin[1:], len(cell))
        shard = table.column("shard")[0].as_py()
        once = [key[b:e][~often[b:e]].tobytes() for b, e in zip(begin, end)]
        more = [key[b:e][often[b:e]].tobytes() for b, e in zip(begin, end)]
        return pa.table({"cell": pa.array(found.astype(np.int32)), "shard": pa.array([shard] * len(found), pa.int32()),
                         "once": pa.array(once, pa.binary()), "more": pa.array(more, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for c in ("once", "more") for x in table.column(c)]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        shared[sum(map(len, parts[:len(table)])):] = True  # more than once in one shard
        ends = np.cumsum([len(p) for p in parts])
        found = [p[f] for p, f in zip(parts, np.split(shared, ends[:-1]))]
        own = [np.concatenate(x).tobytes() for x in zip(found[:len(table)], found[len(table):])]
        return pa.table({"shard": table.column("shard"), "cell": table.column("cell"), "keys": pa.array(own, pa.binary())})

    return (sharded.groupBy("shard").applyInArrow(send, PHRASES)
            .groupBy("cell").applyInArrow(answer, SHARED))


def is_shared(hashes: np.ndarray, shared: pa.Table, cells: int) -> np.ndarray:
    """Whether each phrase hash of a shard is among its shared ones."""
    known = [np.frombuffer(k.as_py(), np.uint32).astype(np.uint64) | np.uint64(c.as_py() << 32)
             for c, k in zip(shared.column("cell"), shared.column("keys"))]
    if not known or not len(hashes):
        return np.zeros(len(hashes), bool)
    table = np.sort(np.concatenate(known))
    cell, key = to_range(hashes, cells)
    wanted = cell.astype(np.uint64) << np.uint64(32) | key
    place = np.minimum(np.searchsorted(table, wanted), max(len(table) - 1, 0))
    return table[place] == wanted if len(table) else np.zeros(len(hashes), bool)


def by_shard(docs: DataFrame, shard: Column, *columns: Column) -> DataFrame:
    """Documents with their shard number."""
    return docs.select(shard.cast("int").alias("shard"), *columns)


def even_shard(docs: DataFrame, key: str) -> Column:
    """A shard by the hash of a column."""
    return F.pmod(F.xxhash64(key), F.lit(shard_count(docs)))
