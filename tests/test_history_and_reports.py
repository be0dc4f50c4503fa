"""Late customer changes, erasure, the split fact stream and product reports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.locations import canonical_location
from strata.operators import forecast, reports, scd
from strata.plans import erasure
from strata.plans.lakehouse import Lakehouse
from strata.sources.raw import CUSTOMER_CHANGE_ARRIVALS_SCHEMA, CUSTOMER_DIM_SCHEMA
from strata.streaming.late_changes import apply_arrivals, open_history

END = dt.datetime(9999, 12, 31)
FACT_SCHEMA = "Sales_Date date, Customer_ID bigint, Product_ID bigint, Total_Quantity bigint, Total_Revenue double"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def plain_histories(dim, changes):
    """The dimension by looking at every start of a key in turn."""
    out = Counter(r for r in dim if r[0] not in {c[0] for c in changes})
    for key in {c[0] for c in changes} - {None}:
        known = [r for r in dim if r[0] == key]
        own = [c for c in changes if c[0] == key]
        if known or any(c[1] is not None for c in own):
            own = [c for c in own if c[1] is not None]
        if not own:
            out += Counter(known)
            continue
        known = [r for r in known if r[2] < r[3]]
        places = {c[2]: c[1] for c in own} | {r[2]: r[1] for r in known}
        starts, versions = sorted(places), []
        for i, start in enumerate(starts):
            ends = starts[i + 1 : i + 2] + ([max(e)] if (e := [r[3] for r in known if r[2] <= start < r[3]]) else [])
            version = [key, places[start], start, min(ends, default=END)]
            if versions and versions[-1][3] == start and versions[-1][1] == version[1]:
                versions[-1][3] = version[3]
            else:
                versions.append(version)
        out += Counter((*v, v[3] == END) for v in versions)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_late_changes_in_any_order_give_the_same_history(spark, scratch_dir, seed):
    rnd = random.Random(seed)
    dim, changes = [], []
    for key in range(60):
        at = rnd.randint(0, 50)
        for _ in range(rnd.randint(0, 4)):
            until = at + rnd.randint(-2 if rnd.random() < 0.1 else 1, 40)
            dim.append((key, rnd.choice(["a", "b", None]), day(at), day(until), False))
            at = until + rnd.choice([0, 0, 0, 5])
        if rnd.random() < 0.7:
            dim.append((key, rnd.choice("ab"), day(at), END, True))
        # Places of one instant would be a free choice, so each instant has one.
        for at in rnd.sample(range(300), rnd.choice([0, 1, 2, 6])):
            changes.append((key, rnd.choice(["a", "b", "c", None]), day(at)))
    dim.append(dim[0])
    changes.append((None, "a", day(3)))
    arrivals = [*changes, *changes[:20]]
    rnd.shuffle(arrivals)
    points, dimension = open_history(spark, spark.createDataFrame(dim, CUSTOMER_DIM_SCHEMA), scratch_dir)
    for epoch, first in enumerate(range(0, len(arrivals), 60)):
        batch = spark.createDataFrame([(*c, day(400)) for c in arrivals[first : first + 60]], CUSTOMER_CHANGE_ARRIVALS_SCHEMA)
        apply_arrivals(batch, epoch, points, dimension)
        apply_arrivals(batch, epoch, points, dimension)  # as after a restart
    assert Counter(map(tuple, dimension.read().collect())) == plain_histories(dim, changes)


def test_pairs_of_a_large_basket_are_complete(spark, monkeypatch):
    monkeypatch.setattr(reports, "BASKET_BLOCK", 7)
    baskets = [(1, range(60)), (2, (3, 4)), (3, (4,)), (4, (4, 3, 61))]
    rows = [(day(0).date(), c, p, 1, 1.0) for c, products in baskets for p in products] + [(None, 1, 99, 1, 1.0), (day(0).date(), None, 99, 1, 1.0)]
    found = {(r["product_a"], r["product_b"]): r for r in reports.bought_together(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    pairs = Counter((a, b) for _, products in baskets for a in products for b in products if a < b)
    assert {k: r["baskets_both"] for k, r in found.items()} == pairs
    assert tuple(found[3, 4])[2:] == (3, 3, 4, 3 * 4 / (3 * 4))


def test_periods_range_over_calendar_days(spark):
    sales = [("2025-01-31", 1, 1.0), ("2025-02-01", 1, 2.0), ("2025-02-27", 1, 4.0), ("2025-02-28", 1, None), ("2025-04-01", 1, 8.0), ("2025-02-01", None, 16.0)]
    rows = [(dt.date.fromisoformat(d), 1, p, 1, r) for d, p, r in sales]
    found = {(str(r[0]), r[1]): tuple(r)[2:] for r in reports.period_to_date(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert found["2025-02-27", 1] == (4.0, 6.0, 7.0, 7.0, 1.0)
    assert found["2025-02-28", 1] == (0.0, 6.0, 7.0, 6.0, 1.0)  # January 31 left the 28 days
    assert found["2025-04-01", 1] == (8.0, 8.0, 15.0, 8.0, 0.0)  # March had no sales
    assert found["2025-02-01", None] == (16.0, 16.0, 16.0, 16.0, 0.0)


def test_forecast_beats_last_months_weekday_means(spark, sf001):
    lake = Lakehouse(spark, sf001)
    fact, calendar = lake.fact(), lake.calendar()
    last = calendar.agg(F.max("Date")).first()[0] - dt.timedelta(days=28)
    before = fact.where(F.col("Sales_Date") <= F.lit(last))
    found = forecast.forecast_demand(before, calendar.where(F.col("Date") <= F.lit(last)))
    daily = forecast.daily_demand(fact)
    month = daily.where(F.col("Date").between(F.lit(last - dt.timedelta(days=27)), F.lit(last)))
    means = month.groupBy("Product_ID", F.dayofweek("Date").alias("weekday")).agg((F.sum("quantity") / 4).alias("mean"))
    tried = found.withColumn("weekday", F.dayofweek("Date")).join(means, ["Product_ID", "weekday"], "left").join(daily, ["Product_ID", "Date"], "left").fillna(0)
    assert found.count() == 28 * forecast.daily_demand(before).select("Product_ID").distinct().count()
    own, simple = tried.agg(*[F.avg(F.pow(F.col("quantity") - F.col(c), F.lit(2))) for c in ("expected_quantity", "mean")]).first()
    assert own < 0.95 * simple


def test_rows_of_no_length_do_not_move_to_themselves(spark):
    rows = [(1, "a", day(1), day(1), False), (2, "a", day(1), day(1), False), (2, "a", day(1), day(1), False), (3, "a", day(0), day(1), False), (3, "b", day(1), END, True)]
    found = scd.transitions(spark.createDataFrame(rows, CUSTOMER_DIM_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("a", "a", 2, 1), ("a", "b", 1, 1)}


def test_ligatures_fold_to_letters(spark):
    found = spark.createDataFrame([("EASTﬁeld",), ("Eastfield ",), ("Eastﬂield",)], "t string").select(canonical_location("t")).collect()
    assert [r[0] for r in found] == ["Eastfield", "Eastfield", "UNKNOWN"]
