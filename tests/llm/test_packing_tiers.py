"""Sequence lengths that documents of mixed lengths are packed into."""

from __future__ import annotations

import random
from collections import Counter

from portico.llm import packing


def test_every_tier_has_sequences_of_its_own_length():
    rng = random.Random(1)
    lengths = [rng.choice([100, 200, 240, 450, 480, 1000, 2000, 5000]) + rng.randrange(20) for _ in range(800)]
    pieces = packing.pack_lengths(lengths, 2048, 256)
    tokens = sorted((doc, start, length) for doc, start, length, _, _ in pieces)
    at = [0] * len(lengths)
    for doc, start, length in tokens:
        assert start == at[doc]
        at[doc] += length
    assert at == lengths
    filled: Counter[int] = Counter()
    for _, _, length, sequence, _ in pieces:
        filled[sequence] += length
    sizes = Counter(filled.values())
    assert min(sizes[t] for t in (256, 512, 1024, 2048)) >= 10
    assert sum(n for size, n in sizes.items() if size not in (256, 512, 1024, 2048)) <= 1
