"""Hierarchical packing of tokenised documents into context windows.

Every document is routed to a tier by its length. Whole long windows come
first; what remains is packed tier by tier into sequences of the tier's own
length, and a gap is filled from the shorter tiers, cutting a document where the
sequence ends. So all sequences but the last few of a batch are full. The last
ones take power-of-two lengths, which need no padding, down to the shortest tier.

Packing happens inside the tasks that tokenise, on one Arrow batch of
documents at a time: nothing is shuffled, and a batch leaves at most one window
of its own with padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How this family of byte-level vocabularies cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 50_000
# A single space between two visible characters always starts a new token.
_CUT = re.compile(r"(?<=\S) (?=\S)")

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "tier int, step_group long, token_ids binary")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoding of a byte-level BPE vocabulary stored as a tokenizer JSON file.

    Its added tokens are single tokens wherever their text occurs. Those that take
    in spaces or must stand alone as words are refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = spec.get("added_tokens", [])
    if any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or " " in t["content"] for t in added):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    special = {t["content"]: t["id"] for t in added}
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_parts(text: str) -> Iterator[str]:
    """A long text cut where tokens are cut anyway, so parts can be encoded alone."""
    begin = 0
    while len(text) - begin > PART_CHARS:
        cut = _CUT.search(text, begin + PART_CHARS)
        if not cut:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:] if begin else text


def encode_text(encoding: tiktoken.Encoding, text: str | None, end_id: int) -> np.ndarray:
    """Token ids of a text (null: none) followed by ``end_id``, as uint32."""
    added = bool(text) and any(t in text for t in encoding.special_tokens_set)
    encode = partial(encoding.encode, allowed_special="all") if added else encoding.encode_ordinary
    parts = [encode(p) for p in text_parts(text)] if text else []
    return np.concatenate([*(np.array(p, np.uint32) for p in parts), np.array([end_id], np.uint32)])


def pack_lengths(lengths: Sequence[int], window: int, shortest: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) covering every token once.

    Tiers are ``shortest``, twice that, and so on up to ``window``. A document
    first fills whole windows; its rest belongs to the shortest tier that
    holds it and opens a sequence of that length, longest tiers first. The gap is
    filled from the longest tier that still fits, then from the shortest one left,
    which is cut; what is cut off belongs to the tier of its own length.
    """
    pieces, sequence = [], 0
    tiers: dict[int, list[tuple[int, int, int]]] = {}

    def route(doc: int, start: int, length: int) -> None:
        tier = shortest
        while tier < length:
            tier *= 2
        tiers.setdefault(tier, []).append((doc, start, length))
    for doc, total in enumerate(lengths):
        start = 0
        while total - start >= window:
            pieces.append((doc, start, window, sequence, 0))
            start, sequence = start + window, sequence + 1
        if total > start:
            route(doc, start, total - start)
    left = sum(length for rests in tiers.values() for _, _, length in rests)
    while left:
        size = max(tiers)
        while size > left and size > shortest:
            size //= 2
        offset = 0
        while offset < size and left:
            room = size - offset
            tier = max((t for t in tiers if t <= room), default=min(tiers))
            doc, start, length = tiers[tier].pop()
            taken = min(length, room)
            pieces.append((doc, start, taken, sequence, offset))
            if not tiers[tier]:
                del tiers[tier]
            if taken < length:
                route(doc, start + taken, length - taken)
            offset, left = offset + taken, left - taken
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   window: int = 2048, shortest: int = 256, end_id: int = 1,
                   step_tokens: int = 65536) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    ``token_ids`` holds the piece's ids as little-endian uint32, ``start`` its
    place in the document, ``offset`` its place in sequence ``sequence_id``,
    ``tier`` the length the sequence is padded to. Sequences with one
    ``step_group`` hold about ``step_tokens`` tokens, whatever their tiers, so
    training steps cost the same. A null or empty text is the end id alone; rows
    with a null or repeated id are packed like any other; an empty table gives
    no rows. ``vocabulary`` must be readable under one path on every executor.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        base = TaskContext.get().partitionId() << 36
        steps = base
        for batch in batches:
            known: dict[str | None, np.ndarray] = {}
            ids = []
            for value in batch.column(1).to_pylist():
                if value not in known:
                    known[value] = encode_text(encoding, value, end_id)
                ids.append(known[value])
            pieces = pack_lengths([len(x) for x in ids], window, shortest)
            if not pieces:
                continue
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            sizes = np.bincount(sequence, weights=length).astype(np.int64)
            tier = np.full(len(sizes), window)
            for t in (shortest << i for i in range((window // shortest).bit_length())):
                tier[sizes == t] = t
            group = (np.cumsum(tier) - tier) // step_tokens
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array(np.array([len(x) for x in ids], np.int64)[doc]), pa.array(sequence + base),
                pa.array(offset), pa.array(tier[sequence].astype(np.int32)), pa.array(group[sequence] + steps),
                pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)],
                         pa.binary()),
            ], names=[c.split()[0] for c in PIECES.split(", ")])
            base += len(sizes)
            steps += int(group[-1]) + 1

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(pack, PIECES)
