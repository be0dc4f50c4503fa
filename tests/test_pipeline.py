"""Restart and grouping laws of the multi-step jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators import scd
from strata.sources.raw import CUSTOMER_DIM_SCHEMA, CUSTOMER_UPDATES_SCHEMA

AT = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


class Stopped(Exception):
    pass


def test_history_of_customers_without_open_version_is_kept(spark):
    times = [dt.datetime(2025, m, 1) for m in range(1, 7)]
    dim = spark.createDataFrame([(k, "a", times[0], times[3], False) for k in (1, 2, 3)], CUSTOMER_DIM_SCHEMA)
    updates = spark.createDataFrame([(1, "b", times[2]), (2, "a", times[3]), (3, None, times[5])], CUSTOMER_UPDATES_SCHEMA)
    opened = scd.scd2_change_rows(dim, updates, keep_history=True).collect()
    assert {(r["Customer_ID"], r["Customer_Location"], r["valid_from"]) for r in opened} == {(2, "a", times[3]), (3, None, times[5])}
