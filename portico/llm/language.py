"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton of a small labelled sample recognises
every string that occurs in it. A document is cut greedily into the longest
phrases each automaton knows; text in the automaton's own language needs the
fewest phrases. The count, scaled by the size of the sample, estimates the
cross entropy in bits per byte.

The automata are small tables of fixed size. Texts are cut into equal blocks
and all blocks of a batch walk through a table together, so the work per byte
is a few array operations and a very long text costs no more than many short
ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portico.llm.words import text_bytes

UNKNOWN = "und"
BLOCK = 512
SAMPLE_DOCS = 40  # labelled documents per language at most
SAMPLE_CHARS = 1000  # characters of each
RUN_BLOCKS = 8192


class Automaton(NamedTuple):
    """Transitions of one language, few enough to send to every task: ``edges``
    has a row of states, one of byte classes and one of next states."""

    language: str
    edges: np.ndarray
    scale: float

    def table(self) -> np.ndarray:
        """Next state by state and byte class, flattened. A negative entry -s-1
        ends a phrase and goes on in state s."""
        state, code, following = self.edges
        restart = np.full(CLASSES, -1, np.int32)  # an unknown byte is a phrase of its own
        begins = state == 0
        restart[code[begins]] = -following[begins] - 1
        steps = np.tile(restart, (following.max(initial=0) + 1, 1))
        steps[state, code] = following
        steps[:, FILLING] = np.arange(len(steps))
        return steps.ravel()


def fold_bytes(text: bytes) -> np.ndarray:
    """Class of each byte: 0 for anything but letters, 1-26 for a-z in either
    case, 27-90 and 91-122 for the parts of other UTF-8 characters."""
    return _FOLD[np.frombuffer(text, np.uint8)]


_FOLD = np.zeros(256, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(1, 27)
_FOLD[128:192] = np.arange(27, 91)
_FOLD[192:224] = np.arange(91, 123)
_FOLD[224:256] = 123
FILLING = 124  # class of the places after the end of a text: they change no state and end no phrase
CLASSES = 125


def suffix_automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    steps, link, longest, last = [{}], [-1], [0], 0
    for c in codes.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                longest.append(longest[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


def language_automaton(language: str, texts: list[str]) -> Automaton:
    """Automaton of the joined texts."""
    codes = fold_bytes("\n".join(texts).encode())
    steps = suffix_automaton(codes)
    edges = [(state, code, following) for state, known in enumerate(steps) for code, following in known.items()]
    return Automaton(language, np.array(edges, np.int32).reshape(-1, 3).T.copy(), float(np.log2(len(codes) + 2)))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  docs_per_language: int = SAMPLE_DOCS, chars_per_doc: int = SAMPLE_CHARS) -> list[Automaton]:
    """Automata for every language label, from a bounded sample.

    Per language the sample holds at most ``docs_per_language`` different texts,
    those with the smallest hashes, and ``chars_per_doc`` characters of each; this
    is the only part of the job that does not read everything. Rows without
    text or label are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("text", F.substring("text", 1, chars_per_doc)).withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (rows.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= docs_per_language))
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "n").agg(F.min("text").alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r.n)):
        texts.setdefault(row.lang, []).append(row.text)
    return [language_automaton(language, own) for language, own in texts.items()]


def count_phrases(steps: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Phrases in each column of ``blocks`` (place, block) by an automaton's table."""
    state = np.zeros(blocks.shape[1], np.int32)
    phrases = np.zeros(blocks.shape[1], np.int32)
    for codes in blocks:
        state *= CLASSES
        state += codes
        state = steps.take(state)
        ended = state >> 31  # -1 where a phrase ended
        phrases -= ended
        state ^= ended
    return phrases


def cross_entropies(tables: list[np.ndarray], scales: list[float], texts: pa.Array) -> np.ndarray:
    """Bits per byte of each text (row) under each automaton's table (column).

    Blocks are parsed separately, so a text gets the same values in any company.
    """
    data, offsets = text_bytes(texts)
    codes = np.append(_FOLD[data], np.zeros(BLOCK, np.uint8))
    sizes = np.diff(offsets)
    per_text = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), per_text)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = offsets[:-1][owner] + nth * BLOCK
    length = np.minimum(sizes[owner] - nth * BLOCK, BLOCK)
    total = np.zeros((len(sizes), len(tables)))
    # blocks of like length go together, so that short ones need little filling
    order = np.argsort(length, kind="stable")
    for i in range(0, len(order), RUN_BLOCKS):
        part = order[i:i + RUN_BLOCKS]
        places = np.arange(length[part].max())[:, None]
        blocks = np.where(places < length[part], codes[begin[part] + places], FILLING)
        for k, steps in enumerate(tables):
            total[:, k] += np.bincount(owner[part], count_phrases(steps, blocks), len(sizes))
    return total * scales / np.maximum(sizes, 1)[:, None]


def predict_language(docs: DataFrame, automata: list[Automaton], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added.

    The language with the lowest cross entropy wins, the first in alphabetical
    order on a tie. ``score`` is 0 for no lead over the second language and
    nears 1 with a large one. A text that is null or has no letter, and any
    text when nothing could be learned, gets ``und`` and score 0. Columns of
    ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(sorted(automata, key=lambda a: a.language))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    source = docs.select(*kept)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        tables, scales = [a.table() for a in models], [a.scale for a in models]
        names = np.array([a.language for a in models] + [UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.schema.names.index(text))
            lettered = pa.compute.fill_null(pa.compute.match_substring_regex(texts, r"\pL"), False)
            found, score = np.full(len(texts), len(models)), np.zeros(len(texts))
            if models and len(texts):
                bits = cross_entropies(tables, scales, texts)
                rows, found = np.arange(len(texts)), bits.argmin(1)
                least = bits[rows, found]
                bits[rows, found] = np.inf
                second = bits.min(1) if len(models) > 1 else np.full(len(texts), np.inf)
                score = np.where(second > 0, 1 - least / np.maximum(second, 1e-9), 0.0)
                none = ~lettered.to_numpy(zero_copy_only=False)
                found[none], score[none] = len(models), 0.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[found].tolist(), pa.string()), pa.array(score)],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType(list(source.schema.fields)).add("lang_pred", "string").add("score", "double")
    return source.mapInArrow(predict, schema)
