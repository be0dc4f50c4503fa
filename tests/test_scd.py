"""Type-2 merge golden cases, invariants, and the one-at-a-time stream merge
against a brute-force replay; rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from strata.operators import scd
from strata.sources.raw import CUSTOMER_DIM_SCHEMA, CUSTOMER_UPDATES_SCHEMA
from strata.streaming.dimension import apply_in_order

JAN, FEB, MAR = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
END = dt.datetime(9999, 12, 31)

DIM = [
    (1, "Texas", JAN, END, True),
    (2, "Texas", JAN, END, True),
    (3, "Georgia", JAN, FEB, False),
    (3, "Arizona", FEB, END, True),
    (4, "Colorado", JAN, END, True),
    (5, "Illinois", JAN, END, True),
    (6, None, JAN, END, True),
    (8, "Texas", JAN, FEB, False),
]
UPDATES = [(1, "Texas", MAR), (2, "Florida", MAR), (3, "Georgia", MAR), (5, None, MAR), (6, "Texas", MAR),
           (7, "Washington", MAR), (8, "Florida", MAR)]


def frames(spark, dim=DIM, updates=UPDATES):
    return spark.createDataFrame(dim, CUSTOMER_DIM_SCHEMA), spark.createDataFrame(updates, CUSTOMER_UPDATES_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_golden(spark):
    dim, upd = frames(spark)
    out = rows(scd.scd2_apply(dim, upd))
    assert len(out) == 12
    assert sum(1 for r in out if r[4]) == 8
    assert (2, "Texas", JAN, MAR, False) in out and (2, "Florida", MAR, END, True) in out
    assert (3, "Arizona", FEB, MAR, False) in out and (3, "Georgia", MAR, END, True) in out
    assert (7, "Washington", MAR, END, True) in out
    assert (8, "Florida", MAR, END, True) in out and (8, "Texas", JAN, FEB, False) in out
    assert (5, "Illinois", JAN, END, True) in out and (6, None, JAN, END, True) in out


def test_merge_null_safe(spark):
    dim, upd = frames(spark)
    out = rows(scd.scd2_apply(dim, upd, null_safe=True))
    assert len(out) == 14
    assert (5, None, MAR, END, True) in out and (6, "Texas", MAR, END, True) in out


def test_reapplying_a_batch_changes_nothing(spark):
    dim, upd = frames(spark)
    once = scd.scd2_apply(dim, upd)
    assert rows(scd.scd2_apply(once, upd)) == rows(once)
    once_ns = scd.scd2_apply(dim, upd, null_safe=True)
    assert rows(scd.scd2_apply(once_ns, upd, null_safe=True)) == rows(once_ns)


def test_latest_update_wins_and_stale_is_ignored(spark):
    dim = [(1, "Texas", FEB, END, True)]
    upd = [(1, "Ohio", MAR), (1, "Utah", MAR + dt.timedelta(days=1)), (1, "Iowa", JAN)]
    out = rows(scd.scd2_apply(*frames(spark, dim, upd)))
    assert out == sorted([(1, "Texas", FEB, MAR + dt.timedelta(days=1), False),
                          (1, "Utah", MAR + dt.timedelta(days=1), END, True)], key=str)
    stale = rows(scd.scd2_apply(*frames(spark, dim, [(1, "Iowa", JAN)])))
    assert stale == [(1, "Texas", FEB, END, True)]


def test_stage_rows(spark):
    dim, upd = frames(spark)
    changes = scd.scd2_changes(scd.compare_snapshot(upd, dim))
    staged = scd.scd2_stage(changes).collect()
    assert changes.count() == 4 and len(staged) == 6
    assert sum(1 for r in staged if r.merge_key is None) == 2


def test_integrity_finds_planted_issues(spark):
    rows_ = [
        (1, "A", JAN, FEB, False), (1, "B", FEB, END, True),  # clean
        (2, "A", JAN, END, True), (2, "B", FEB, END, True),  # many_current + overlap
        (3, "A", JAN, FEB, False),  # no_current
        (4, "A", FEB, JAN, False), (4, "B", MAR, END, True),  # bad_interval + gap
        (5, "A", JAN, END, False),  # flag_mismatch + no_current
    ]
    dim = spark.createDataFrame(rows_, CUSTOMER_DIM_SCHEMA)
    got = {(r.Customer_ID, r.issue) for r in scd.integrity_issues(dim).collect()}
    assert got == {(2, "many_current"), (2, "overlap"), (3, "no_current"), (4, "bad_interval"), (4, "gap"),
                   (5, "flag_mismatch"), (5, "no_current")}


def brute_force(dim, updates):
    """Apply updates one at a time in (time, location) order, by the rules."""
    versions = [list(r) for r in dim]
    ups = sorted((u for u in updates if u[0] is not None), key=lambda u: (u[2], u[1] is None, u[1] or ""))
    for key, loc, ts in ups:
        cur = [v for v in versions if v[0] == key and v[4]]
        if cur and ts <= max(v[2] for v in cur):
            continue
        if cur:
            closing = [v for v in cur if v[1] is not None and loc is not None and v[1] != loc]
            if not closing:
                continue
            for v in closing:
                v[3], v[4] = ts, False
        versions.append([key, loc, ts, END, True])
    return sorted((tuple(v) for v in versions), key=str)


def test_stream_merge_matches_one_at_a_time_replay(spark):
    rnd = random.Random(7)
    locs = ["A", "B", "C", None]
    dim = []
    for k in range(1, 30):
        if rnd.random() < 0.8:
            dim.append((k, rnd.choice(locs), JAN, END, True))
        if rnd.random() < 0.1:
            dim.append((k, rnd.choice(locs), JAN - dt.timedelta(days=40), JAN, False))
    updates = []
    for _ in range(200):
        k = rnd.choice(list(range(1, 35)) + [None])
        updates.append((k, rnd.choice(locs), JAN + dt.timedelta(days=rnd.randint(-5, 60))))
    updates += updates[:20]  # repeated rows change nothing
    got = rows(apply_in_order(*frames(spark, dim, updates)))
    assert got == brute_force(dim, updates)


def test_merge_rows_update_insert_keep_and_ambiguity(spark):
    import pytest
    from strata.operators.merge import merge_rows

    target = spark.createDataFrame([(1, "a", 10), (2, "b", 10), (3, "c", 10)], "k long, v string, ts long")
    source = spark.createDataFrame([(1, "A", 20), (2, "B", 5), (4, "D", 30)], "k long, v string, ts long")
    out = merge_rows(
        target, source, ["k"],
        update_when=lambda t, s: s("ts") > t("ts"),
        update_set={"v": lambda t, s: s("v"), "ts": lambda t, s: s("ts")},
        insert_values={"k": lambda t, s: s("k"), "v": lambda t, s: s("v"), "ts": lambda t, s: s("ts")},
    )
    assert sorted(map(tuple, out.collect())) == [(1, "A", 20), (2, "b", 10), (3, "c", 10), (4, "D", 30)]
    twice = source.unionByName(spark.createDataFrame([(1, "Z", 40)], "k long, v string, ts long"))
    with pytest.raises(Exception, match="ambiguous merge"):
        merge_rows(target, twice, ["k"], None, {"v": lambda t, s: s("v")}, {}).collect()


def test_changes_are_merged_without_a_broadcast(spark):
    from strata.operators import scd

    now = "timestamp'2025-01-01'"
    dim = spark.range(5).selectExpr("id as Customer_ID", "'a' as Customer_Location", f"{now} as valid_from", f"{now} as valid_to", "id > 1 as is_current")
    updates = spark.range(5).selectExpr("id as Customer_ID", "'b' as Customer_Location", f"{now} as update_ts")
    assert "Broadcast" not in scd.scd2_change_rows(dim, updates)._jdf.queryExecution().toString()


def test_known_keys_are_not_broadcast(spark, scratch_dir):
    frames(spark)[0].write.parquet(scratch_dir)
    dim = spark.read.parquet(scratch_dir)
    versions = spark.createDataFrame([(3, "Ohio", MAR, END, True), (9, "Ohio", MAR, END, True), (None, "Ohio", MAR, END, True)], CUSTOMER_DIM_SCHEMA)
    unknown = scd.unknown_keys(versions, dim)
    assert rows(unknown.select("Customer_ID")) == [(9,), (None,)]
    assert "Broadcast" not in unknown._jdf.queryExecution().toString()
