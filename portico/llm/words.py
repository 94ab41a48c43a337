"""Word hashes of whole Arrow text columns, computed with NumPy inside a task.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Letters A-Z may be lower-cased first. Each word gets a
64-bit hash: the sum of one random number per (byte, place in the word), so a
whole batch of texts is hashed by a few array passes and no Python loop.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
RUN_BYTES = 1 << 18
PLACES = 64  # places with random numbers of their own; later ones are rescaled
_RANDOM = np.random.default_rng(20240229)
_BYTE_AT = _RANDOM.integers(1, 2**64, size=(256, PLACES), dtype=np.uint64)
_BYTE_AT[list(SPACES)] = 0
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of a text column, in order."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hashes: np.ndarray  # uint64 per word
    first: np.ndarray  # per text, number of its first word; one more entry at the end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each text; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a few neighbouring texts."""
    none = np.zeros(0, np.int64)
    word = ~_IS_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner], ends[inner - 1] = word[inner], word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return none, none, np.zeros(0, np.uint64)
    span = np.diff(np.append(start, len(data))).astype(np.int32)
    place = np.arange(start[0], len(data), dtype=np.int32) - np.repeat(start.astype(np.int32), span)
    each = _BYTE_AT.ravel()[(data[start[0]:].astype(np.int32) << 6) | (place & 63)]
    if (end - start).max() > PLACES:
        far = place >= PLACES
        each[far] *= (place[far] >> 6).astype(np.uint64) * _ODD * np.uint64(2) + np.uint64(1)
    return start, end, mix(np.add.reduceat(each, start - start[0]))


def split_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Find and hash every word of every text, a cache-sized run of texts at a time."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    found, i = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES)) - 1)
        if offsets[j] > offsets[i]:
            start, end, hashes = _words_of(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            found.append((start + offsets[i], end + offsets[i], hashes))
        i = j
    start, end, hashes = map(np.concatenate, zip(*found))
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, by doubling; the last
    ``length - 1`` places have none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(n, np.uint64), 0
    power, size, step = hashes, 1, _ODD
    while True:
        if length & size:
            out = out * step + power[done:done + n]
            done += size
        if size * 2 > length:
            return mix(out + np.uint64(length))
        power = power[:-size] * step + power[size:]
        size *= 2
        step = np.uint64(int(step) * int(step) * 3 % 2**64)
