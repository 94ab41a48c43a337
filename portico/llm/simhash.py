"""Near duplicates by SimHash fingerprints, compared bit by bit for many at once.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all
shingles. Like texts have fingerprints that differ in few bits.

1. Rows with one fingerprint are one node, counted before anything is shuffled.
2. The 64 bits are cut into ``radius + 2`` parts. Fingerprints that differ in at
   most ``radius`` bits agree in two parts at least, so each node is sent to a
   bucket for every pair of parts.
3. A sorted run of buckets is stored as 64 bit planes: word ``w`` of plane ``b``
   holds bit ``b`` of 64 neighbouring fingerprints. One fingerprint is compared
   with a word of others by adding the planes it differs in to carry-save
   counters. A word is abandoned once all its fingerprints are out of reach.

Large buckets are cut into blocks, and pairs of blocks go to tasks of their own.
A bucket returns one edge per node, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.llm.components import connected_components
from portico.session import ensure_checkpoint_dir

BITS = 64
WORDS = 3
RADIUS = 2
SEED = 42
BLOCK = 1 << 14  # fingerprints of a bucket that one task compares with as many others
HASHES = 1 << 16  # shingle hashes whose bits are counted at once
PAIRS = 1 << 20  # pairs of a fingerprint and a word of others that are compared at once
_ALL = np.uint64(2**BITS - 1)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """SimHash of a text: bit by bit, whether over half the shingle hashes have it.

    Letters A-Z are lower-cased, words parted by ASCII white space. Repeated
    shingles count each time; fewer words are one shingle; no words give zero.
    """
    found = text.translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(len(found) - words + 1, 1)
    spans = zip(starts[:n].tolist(), ends[min(words, len(found)) - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = sum(np.unpackbits(hashes[i:i + HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
               for i in range(0, n, HASHES))
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Planes by words: bit ``i % 64`` of word ``i // 64`` in plane ``b`` is bit ``b`` of fingerprint ``i``."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _lanes(first: np.ndarray, end: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Bits of the places from ``first`` up to ``end`` within each word."""
    low = np.clip(first - word * BITS, 0, BITS).astype(np.uint64)
    high = np.clip(end - word * BITS, 0, BITS).astype(np.uint64)

    def below(n: np.ndarray) -> np.ndarray:
        return np.where(n >= BITS, _ALL, (np.uint64(1) << (n % np.uint64(BITS))) - np.uint64(1))

    return below(high) & ~below(low)


def near_pairs(prints: np.ndarray, first: np.ndarray, end: np.ndarray, radius: int = RADIUS
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints that differ in at most ``radius`` bits, in parts.

    Fingerprint ``i`` is compared with those at ``first[i]`` up to ``end[i]``.
    """
    planes = bit_planes(prints)
    masks = np.where(np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, _ALL, np.uint64(0))
    counts = np.where(end > first, (end - 1) // BITS - first // BITS + 1, 0)
    width = max(radius.bit_length(), 1)
    start = 2**width - 1 - radius  # counters that begin here overflow at radius + 1
    total = np.cumsum(counts)
    for rows in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(total // PAIRS)) + 1):
        one = np.repeat(rows, counts[rows])
        word = first[one] // BITS + np.arange(len(one)) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
        near = _lanes(first[one], end[one], word)
        counters = [np.full(len(one), _ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for b in range(BITS):
            carry = planes[b][word] ^ masks[b][one]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            near &= ~carry
            if b % 8 == 7:
                left = np.flatnonzero(near)
                one, word, near = one[left], word[left], near[left]
                counters = [c[left] for c in counters]
        row, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        yield one[row], word[row] * BITS + lane


def smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest one that it is linked with, directly or not."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[left], least[right])
        following = least.copy()
        for side in (left, right):
            np.minimum.at(following, side, low)
            np.minimum.at(following, least[side], low)
        following = following[following]
        if (following == least).all():
            return least
        least = following


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted rows as arrays of columns, never cut within a group; the first four
    columns name the group."""
    held = np.zeros((6, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], 1)
        last = np.flatnonzero((np.diff(held[:4]) != 0).any(0))
        if len(last):
            yield held[:, :last[-1] + 1]
            held = held[:, last[-1] + 1:]
    if held.shape[1]:
        yield held


def _group_edges(rows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from fingerprints to the first one in their group that they are
    linked with, directly or not."""
    _, _, one, two, own, prints = rows
    places = np.arange(len(prints))
    new = np.append(True, (np.diff(rows[:4]) != 0).any(0))
    group, begins = np.cumsum(new) - 1, np.flatnonzero(new)
    ends = np.append(begins[1:], len(prints))[group]
    # of two different blocks, the members of the first are compared with those of the second
    second = begins[group] + np.bincount(group, own == one)[group].astype(np.int64)
    first = np.where(one == two, places + 1, np.where(own == one, second, ends))
    parts = list(near_pairs(np.ascontiguousarray(prints).view(np.uint64), first, ends, radius))
    least = smallest_linked(len(prints), *(np.concatenate([p[k] for p in parts]) for k in (0, 1)))
    tied = np.flatnonzero(least != places)
    return prints[tied], prints[least[tied]]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (``fingerprint``, distinct
    and not null) that differ in at most ``radius`` bits."""
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    parts = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(parts, 2))]
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("parts"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    entries = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.parts", "k.bits")
    sizes = entries.groupBy("parts", "bits").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least("own", k).alias("one"), F.greatest("own", k).alias("two")))
    groups = ["parts", "bits", "one", "two"]
    placed = (entries.join(sizes, ["parts", "bits"]).withColumn("own", own)
              .select("parts", "bits", "fingerprint", "own", F.explode(pairs).alias("p"))
              .select("parts", "bits", "p.one", "p.two", "own", "fingerprint")
              .repartition(*groups).sortWithinPartitions(*groups, "own"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in _group_edges(rows, radius)], names=["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Rows link when their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest id reachable by links, the row's own included.
    A text that is null or has no words has fingerprint 0 and links like any
    other. Repeated rows stay; null ids lose against any other, and a component of
    null ids only has a null ``component_id``. Other columns are not used.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint((t.as_py() or "").encode()) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        hashed, "doc_id long, fingerprint long").checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    component = connected_components(link_fingerprints(nodes.select("fingerprint"), radius))
    named = nodes.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
