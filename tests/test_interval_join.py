"""The bucketed interval join against a naive pairing, on made-up rows with
long, open-ended, empty and reversed intervals and NULL keys."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.operators.joins import interval_join

T0 = dt.datetime(2025, 1, 1)
END = dt.datetime(9999, 12, 31)


def at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_naive_pairs(spark, how):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([1, 2, 3, None]), at(rnd.randint(0, 24 * 120))) for i in range(400)]
    versions = []
    for k in (1, 2, 3, 4):
        for j in range(rnd.randint(1, 8)):
            a = rnd.randint(-24 * 30, 24 * 150)
            b = rnd.choice([a + rnd.randint(0, 24 * 90), a - 5, a, None])
            versions.append((k, f"v{k}{j}", at(a), END if b is None else at(b)))
    r = spark.createDataFrame(rows, "rid long, k long, t timestamp")
    v = spark.createDataFrame(versions, "vk long, name string, valid_from timestamp, valid_to timestamp")
    got = sorted((x.rid, x.name) for x in interval_join(r, v, "k", "t", "vk", how=how).select("rid", "name").collect())
    want = []
    for rid, k, t in rows:
        hits = [name for vk, name, a, b in versions if k is not None and vk == k and a <= t < b]
        want += [(rid, n) for n in hits] or ([(rid, None)] if how == "left" else [])
    assert got == sorted(want, key=lambda p: (p[0], p[1] or ""))
