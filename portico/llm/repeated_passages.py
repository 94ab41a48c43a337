"""Removal of passages that occur earlier in a corpus, located by automata.

1. From each run of ``window`` words the ``SEED``-word phrase with the smallest
   hash is taken. Equal runs give equal phrases, so a passage that recurs has a
   recurring phrase, found by comparing hashes across the corpus.
2. Each shard of documents compiles an Aho-Corasick automaton of the recurring
   phrases in it and streams all its documents through, which locates every
   place where a repeated run can be.
3. The runs at these places are compared across shards, first by who has them
   earliest. Later ones are cut out of the texts.

Automata are as large as what recurs in one shard, whatever the size of the
corpus, and a document passes through its own shard's automaton only.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.llm.shared_phrases import by_shard, even_shard, is_shared, shard_count, shared_phrases, to_range
from portico.llm.words import Words, phrase_hashes, split_words

WINDOW = 20
CLEANED = "doc_id long, n_words long, n_removed long, kept_text string"


def run_starts(words: Words, length: int) -> np.ndarray:
    """Whether ``length`` words of one document begin at each word."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(len(words.hashes)) + length <= ends


def seed_places(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the phrases chosen from all runs, and the phrases' hashes."""
    seed = (window + 1) // 2
    starts = np.flatnonzero(run_starts(words, window))
    hashes = phrase_hashes(words.hashes, seed)
    if not len(starts):
        return starts, hashes[:0]
    choice = np.lib.stride_tricks.sliding_window_view(hashes, window - seed + 1)
    picked = np.concatenate([part + choice[part].argmin(1) for part in np.array_split(starts, len(starts) // 100_000 + 1)])
    places = np.unique(picked)
    return places, hashes[places]


def locate_phrases(words: Words, places: np.ndarray, length: int) -> np.ndarray:
    """Every word where one of the phrases beginning at ``places`` begins."""
    found = np.zeros(len(words.hashes), bool)
    if not len(places):
        return found
    _, numbers = np.unique(words.hashes, return_inverse=True)
    # a number of its own after each document keeps phrases from running on
    numbers = np.insert(numbers + 1, words.first[1:-1], 0)
    shift = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    # Each number is written as three letters from three alphabets: a state of
    # the automaton searches its next letters one by one, so they must be few.
    base = int(np.ceil((int(numbers.max()) + 1) ** (1 / 3))) + 1
    letters = np.stack([numbers // base**2, numbers // base % base + base, numbers % base + 2 * base], 1) + 1
    stream = letters.astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for place in (places + shift[places]).tolist():
        automaton.add_word(stream[3 * place:3 * (place + length)], 1)
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64)
    hit = np.zeros(len(numbers), bool)
    hit[ends // 3 - length + 1] = True
    return hit[np.arange(len(found)) + shift]


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every row of ``docs``.

    Words are parted by ASCII white space. A run of ``window`` words of one
    document is removed if the same run begins earlier: in a document with a
    smaller id, or before in the same one. All runs are judged on the texts as
    given. ``kept_text`` joins the words left by single spaces. A null or empty
    text has no words; a null id comes before all others; rows with one id follow
    each other in the order of their texts.
    """
    cells = shard_count(docs)
    seed = (window + 1) // 2
    sharded = by_shard(docs, even_shard(docs, doc_id), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def ordered(table: pa.Table) -> tuple[pa.Table, Words, np.ndarray]:
        """Rows in order of id, their words and the hash of the run at each word."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        nulls = table.column("doc_id").null_count  # Arrow sorts nulls last
        if nulls:
            table = pa.concat_tables([table.slice(len(table) - nulls), table.slice(0, len(table) - nulls)])
        words = split_words(table.column("text"))
        runs = phrase_hashes(words.hashes, window)
        return table, words, np.concatenate([runs, np.zeros(len(words.hashes) - len(runs), np.uint64)])

    shared = shared_phrases(sharded, lambda t: seed_places(split_words(t.column("text")), window)[1])

    def earliest(docs: pa.Table, shared: pa.Table) -> pa.Table:
        """Runs around recurring phrases with the first document that has them here."""
        table, words, runs = ordered(docs)
        places, hashes = seed_places(words, window)
        places = places[is_shared(hashes, shared, cells)]
        _, once = np.unique(phrase_hashes(words.hashes, seed)[places], return_index=True)
        found = np.concatenate([[0], np.cumsum(locate_phrases(words, places[once], seed))])
        starts = np.flatnonzero(run_starts(words, window))
        starts = starts[found[starts + window - seed + 1] > found[starts]]
        runs, index = np.unique(runs[starts], return_index=True)
        owner = np.searchsorted(words.first, starts[index], side="right") - 1
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()[owner]
        cell, _ = to_range(runs, cells)
        order = np.argsort(cell, kind="stable")
        names, begin = np.unique(cell[order], return_index=True)
        shard = docs.column("shard")[0].as_py() if len(docs) else None
        parts = np.split(order, begin[1:]) if len(names) else []
        return pa.table({"cell": pa.array(names, pa.int32()), "shard": pa.array([shard] * len(names), pa.int32()),
                         "runs": pa.array([runs[p].tobytes() for p in parts], pa.binary()),
                         "docs": pa.array([ids[p].tobytes() for p in parts], pa.binary())})

    def later(table: pa.Table) -> pa.Table:
        """For each shard, the runs that a document of another shard has earlier."""
        runs = [np.frombuffer(r.as_py(), np.uint64) for r in table.column("runs")]
        docs = np.concatenate([np.frombuffer(d.as_py(), np.int64) for d in table.column("docs")])
        source = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        runs = np.concatenate(runs)
        order = np.lexsort((docs, runs))
        after = np.concatenate([[False], runs[order][1:] == runs[order][:-1]])
        lost = np.sort(order[after])  # in order of shard again
        ends = np.searchsorted(source[lost], np.arange(1, len(table)))
        return pa.table({"shard": table.column("shard"), "runs": pa.array(
            [runs[part].tobytes() for part in np.split(lost, ends)], pa.binary())})

    def clean(docs: pa.Table, seen: pa.Table) -> pa.Table:
        table, words, runs = ordered(docs)
        starts = np.flatnonzero(run_starts(words, window))
        own = runs[starts]
        known = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r.as_py(), np.uint64) for r in seen.column("runs"))])
        _, first = np.unique(own, return_index=True)
        again = np.ones(len(own), bool)
        again[first] = False
        again |= np.isin(own, known)
        size = len(words.hashes) + 1
        change = np.bincount(starts[again], minlength=size) - np.bincount(starts[again] + window, minlength=size)
        gone = np.cumsum(change[:-1]) > 0
        kept = []
        for value, a, b in zip(table.column("text"), words.first[:-1], words.first[1:]):
            parts = (value.as_py() or "").encode().split()
            kept.append(b" ".join(parts if not gone[a:b].any() else [p for p, g in zip(parts, gone[a:b].tolist()) if not g]))
        total = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": np.diff(words.first),
                         "n_removed": total[words.first[1:]] - total[words.first[:-1]],
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    grouped = sharded.groupBy("shard")
    heads = grouped.cogroup(shared.groupBy("shard")).applyInArrow(earliest, "cell int, shard int, runs binary, docs binary")
    seen = heads.groupBy("cell").applyInArrow(later, "shard int, runs binary")
    return grouped.cogroup(seen.groupBy("shard")).applyInArrow(clean, CLEANED)
