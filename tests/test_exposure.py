"""Exposure traces and address peaks against direct definitions on random stays."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from portico.operators.exposure import trace_exposure
from portico.operators.intervals import peaks

DAY = datetime(2026, 3, 1)
SCHEMA = "pid string, address string, start timestamp_ntz, end timestamp_ntz"


def random_stays(seed, people, addresses, count, longest):
    rng = random.Random(seed)
    stays = []
    for _ in range(count):
        start = rng.randrange(200)
        # a third of all stays are at one address
        address = 0 if rng.random() < 1 / 3 else rng.randrange(addresses)
        stays.append((str(rng.randrange(people)), f"a{address}", start, start + 1 + rng.randrange(longest)))
    return stays + stays[:3]


def frame(spark, stays):
    return spark.createDataFrame([(p, a, DAY + timedelta(hours=s), DAY + timedelta(hours=e)) for p, a, s, e in stays], SCHEMA)


def exposed_by_definition(stays, first):
    at = {}
    if any(p == first for p, *_ in stays):
        at[first] = min(s for p, _, s, _ in stays if p == first)
    changed = True
    while changed:
        changed = False
        for p, a, s, e in stays:
            for q, b, t, f in stays:
                if p in at and p != q and a == b:
                    meet = max(s, t, at[p])
                    if meet < min(e, f) and meet < at.get(q, 10**9):
                        at[q], changed = meet, True
    return {p: DAY + timedelta(hours=h) for p, h in at.items()}


@pytest.mark.parametrize("seed, people, addresses, count, longest", [(1, 40, 30, 200, 9), (2, 60, 8, 200, 6), (3, 25, 60, 150, 20)])
def test_trace_matches_definition(spark, seed, people, addresses, count, longest):
    stays = random_stays(seed, people, addresses, count, longest)
    got = {r.pid: r.exposed_at for r in trace_exposure(frame(spark, stays).repartition(5), "1").collect()}
    want = exposed_by_definition(stays, "1")
    assert got == want
    assert len(want) > 2


def test_touching_stays_and_unknown_people(spark):
    stays = [("1", "x", 5, 8), ("2", "x", 8, 9), ("3", "x", 1, 5), ("4", "x", 7, 9), ("4", "y", 1, 7), ("5", "y", 6, 8), ("4", "y", 7, 8)]
    got = {r.pid: r.exposed_at for r in trace_exposure(frame(spark, stays), "1").collect()}
    # 2 meets 4 at x after 1 has left; 5 is still at y when 4 returns there
    assert got == {p: DAY + timedelta(hours=h) for p, h in {"1": 5, "4": 7, "2": 8, "5": 7}.items()}
    assert trace_exposure(frame(spark, stays), "nobody").count() == 0
    assert trace_exposure(frame(spark, stays).where("false"), "1").count() == 0


def test_long_chain_is_followed_to_its_end(spark):
    stays = [(str(i + k), f"a{i}", 2 * i, 2 * i + 2) for i in range(1, 12) for k in (0, 1)]
    got = {r.pid: r.exposed_at for r in trace_exposure(frame(spark, stays), "1").collect()}
    assert got == {str(i): DAY + timedelta(hours=2 * max(i - 1, 1)) for i in range(1, 13)}


def test_peaks_match_definition(spark):
    stays = random_stays(7, 12, 5, 150, 15)
    got = {r.address: r[1:] for r in peaks(frame(spark, stays).repartition(6), "address", "pid", "start", "end").collect()}
    for address in {a for _, a, _, _ in stays}:
        there = [len({p for p, a, s, e in stays if a == address and s <= t < e}) for t in range(260)]
        first = there.index(max(there))
        after = next(t for t in range(first, 260) if there[t] < max(there))
        assert got.pop(address) == (max(there), DAY + timedelta(hours=first), DAY + timedelta(hours=after))
    assert not got
