"""Randomized checks of the batch type-2 merge and the integrity check
against direct Python readings of their rules, on made-up dirty histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.operators import scd
from strata.sources.raw import CUSTOMER_DIM_SCHEMA, CUSTOMER_UPDATES_SCHEMA

END = dt.datetime(9999, 12, 31)
T0 = dt.datetime(2025, 1, 1)
LOCS = ["A", "B", "C", None]


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def random_history(rnd: random.Random, keys: int):
    dim = []
    for k in range(1, keys + 1):
        kind = rnd.random()
        if kind < 0.6:  # clean: closed chain then one open version
            t = 0
            for _ in range(rnd.randint(0, 2)):
                nxt = t + rnd.randint(1, 20)
                dim.append((k, rnd.choice(LOCS), day(t), day(nxt), False))
                t = nxt
            dim.append((k, rnd.choice(LOCS), day(t), END, True))
        elif kind < 0.75:  # two open versions
            dim.append((k, rnd.choice(LOCS), day(0), END, True))
            dim.append((k, rnd.choice(LOCS), day(rnd.randint(0, 10)), END, True))
        elif kind < 0.9:  # only closed versions
            dim.append((k, rnd.choice(LOCS), day(0), day(rnd.randint(1, 30)), False))
    return dim


def random_updates(rnd: random.Random, keys: int, n: int):
    ups = [(rnd.choice(list(range(1, keys + 5)) + [None]), rnd.choice(LOCS), day(rnd.randint(-5, 40))) for _ in range(n)]
    ups += [(k, rnd.choice(LOCS), ts) for k, _, ts in ups[: n // 10]]  # same instant, maybe another value
    return ups


def brute_merge(dim, updates, null_safe):
    def differs(a, b):
        return (a != b) if null_safe else (a is not None and b is not None and a != b)

    latest = {}
    for k, loc, ts in updates:
        if k is None:
            continue
        cand = (ts, loc is not None, loc or "")
        if k not in latest or cand > latest[k][0]:
            latest[k] = (cand, loc, ts)
    rows = [list(r) for r in dim]
    opened = []
    for k, (_, loc, ts) in latest.items():
        cur = [r for r in rows if r[0] == k and r[4]]
        if not cur:
            opened.append((k, loc, ts, END, True))
            continue
        if ts <= max(r[2] for r in cur):
            continue
        closing = [r for r in cur if differs(r[1], loc)]
        if closing:
            for r in closing:
                r[3], r[4] = ts, False
            opened.append((k, loc, ts, END, True))
    return sorted([tuple(r) for r in rows] + opened, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("null_safe", [False, True])
def test_batch_merge_matches_rules(spark, seed, null_safe):
    rnd = random.Random(seed)
    dim, ups = random_history(rnd, 40), random_updates(rnd, 40, 80)
    got = scd.scd2_apply(
        spark.createDataFrame(dim, CUSTOMER_DIM_SCHEMA), spark.createDataFrame(ups, CUSTOMER_UPDATES_SCHEMA), null_safe
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_merge(dim, ups, null_safe)


def brute_issues(dim):
    out = set()
    by_key = {}
    for r in dim:
        by_key.setdefault(r[0], []).append(r)
    for k, rows in by_key.items():
        n_cur = sum(1 for r in rows if r[4])
        if n_cur == 0:
            out.add((k, "no_current", len(rows)))
        if n_cur > 1:
            out.add((k, "many_current", len(rows)))
        if any(r[3] <= r[2] for r in rows):
            out.add((k, "bad_interval", len(rows)))
        good = [r for r in rows if r[3] > r[2]]
        if any(a[2] < b[3] and b[2] < a[3] for i, a in enumerate(good) for b in good[i + 1:]):
            out.add((k, "overlap", len(rows)))
        for i, r in enumerate(rows):
            others = [o for j, o in enumerate(rows) if j != i]
            if any(o[2] > r[3] for o in others) and not any(o[2] <= r[3] < o[3] for o in rows):
                out.add((k, "gap", len(rows)))
        if any((r[4] and r[3] != END) or (not r[4] and r[3] == END) for r in rows):
            out.add((k, "flag_mismatch", len(rows)))
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_integrity_matches_rules(spark, seed):
    rnd = random.Random(seed)
    dim = random_history(rnd, 60)
    # Made-up defects for the test: long overlapping versions, reversed intervals, wrong flags.
    for k in range(61, 75):
        a, b = rnd.randint(0, 200), rnd.randint(0, 200)
        dim.append((k, rnd.choice(LOCS), day(a), day(b) if rnd.random() < 0.8 else END, rnd.random() < 0.5))
        dim.append((k, rnd.choice(LOCS), day(rnd.randint(0, 200)), day(rnd.randint(0, 400)), rnd.random() < 0.5))
    got = {(r.Customer_ID, r.issue, r.versions) for r in scd.integrity_issues(spark.createDataFrame(dim, CUSTOMER_DIM_SCHEMA)).collect()}
    assert got == brute_issues(dim)
