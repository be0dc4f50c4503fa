"""Maintenance, withdrawal of loads, the keyed star schema and the customer reports."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import diff_summary, duckdb_rows, norm_rows
from strata.plans import customer_value as V
from strata.plans import upkeep
from strata.plans.lakehouse import Lakehouse, clean_transactions
from strata.plans.star_schema import publish_star, star_schema_publish
from strata.sources.raw import read_source


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job, sql", [(V.customer_cohort_retention, V.CUSTOMER_COHORT_RETENTION_SQL), (V.monthly_sales_as_known, V.MONTHLY_SALES_AS_KNOWN_SQL)])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_reports_match_their_sql(spark, request, job, sql, data):
    folder = request.getfixturevalue(data)
    found, expected = norm_rows(job(spark, folder).collect()), norm_rows(duckdb_rows(sql, folder))
    assert found == expected, diff_summary(found, expected)


def test_second_maintenance_writes_touched_dates_only(spark, sf0001):
    rows = {r[0]: (r[1], r[2]) for r in upkeep.lakehouse_maintenance(spark, sf0001).collect()}
    silver = clean_transactions(read_source(spark, sf0001, "txn_raw"))
    touched = silver.groupBy(F.to_date("Timestamp")).agg(F.max("ingestion_timestamp") >= F.lit(upkeep.NEW_LOADS_FROM))
    assert {d: again for d, (_, again) in rows.items()} == {r[0]: r[1] for r in touched.collect()}
    assert len({again for _, again in rows.values()}) == 2


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_star_links_every_sale_once(spark, request, data):
    folder = request.getfixturevalue(data)
    silver = Lakehouse(spark, folder).silver()
    star = star_schema_publish(spark, folder)
    assert star.agg(F.sum("Total_Quantity")).first()[0] == silver.agg(F.sum("Quantity")).first()[0]
    versions = {}
    for r in read_source(spark, folder, "customer_dim").collect():
        versions.setdefault(r.Customer_ID, []).append((r.valid_from, r.valid_to))
    expected = Counter()
    for r in silver.collect():
        valid = [v for v in versions.get(r.Customer_ID, []) if r.Customer_ID is not None and r.Timestamp and v[0] <= r.Timestamp < v[1]]
        expected[r.Timestamp and r.Timestamp.date(), r.Customer_ID, max(valid)[0] if valid else None, r.Product_ID] += r.Quantity
    found = Counter()
    for r in star.collect():
        found[r.Sales_Date, r.Customer_ID, r.valid_from, r.Product_ID] += r.Total_Quantity
    assert found == expected


def test_members_keep_their_keys(spark, sf0001, scratch_dir):
    lake = Lakehouse(spark, sf0001)
    silver, versions, products = lake.silver(), lake.raw("customer_dim"), lake.raw("product_ref")
    first = publish_star(spark, scratch_dir, silver.where("Customer_ID % 3 > 0"), versions, products.where("Product_ID % 5 > 0"))
    columns = ["customer_key", "Customer_ID", "valid_from", "Customer_Location", "copy"]
    before, items = bag(first["dim_customer"].select(*columns)), bag(first["dim_product"].select("product_key", "Product_ID", "copy"))
    closed = versions.withColumn("valid_to", F.least("valid_to", F.lit(dt.datetime(2026, 1, 1)))).withColumn("is_current", F.lit(False))
    second = publish_star(spark, scratch_dir, silver, closed, products)
    after = bag(second["dim_customer"].select(*columns))
    assert before <= after and len({row[0] for row in after}) == len(after)
    listed = bag(second["dim_product"].select("product_key", "Product_ID", "copy"))
    assert {row for row in items if row[2]} <= set(listed) and len({row[0] for row in listed}) == len(listed)


def test_segments_are_near_their_means(spark, sf001):
    rows = V.customer_segments(spark, sf001).collect()
    points = [[math.log1p(max(v, 0)) for v in (r.recency_days, r.purchase_days, r.revenue)] for r in rows]
    for i in range(3):
        mean = sum(p[i] for p in points) / len(points)
        spread = math.sqrt(sum((p[i] - mean) ** 2 for p in points) / len(points))
        for p in points:
            p[i] = (p[i] - mean) / spread
    groups = {}
    for r, p in zip(rows, points):
        groups.setdefault(r.segment, []).append(p)
    means = {s: [sum(c) / len(c) for c in zip(*g)] for s, g in groups.items()}
    away = {s: [math.dist(p, means[s]) ** 2 for p in g] for s, g in groups.items()}
    assert set(groups) == {1, 2, 3, 4, 5}
    assert sum(map(sum, away.values())) <= 0.5 * 3 * len(points)
    nearer = sum(min(math.dist(p, m) ** 2 for m in means.values()) < own - 1e-9 for s, g in groups.items() for p, own in zip(g, away[s]))
    assert nearer <= 0.01 * len(points)
    assert len({(r.recency_days, r.purchase_days, r.revenue, r.segment) for r in rows}) == len({(r.recency_days, r.purchase_days, r.revenue) for r in rows})


def test_repurchase_model_ranks_customers_and_beats_the_share(spark, sf001):
    fact = Lakehouse(spark, sf001).fact()
    rows = V.customer_repurchase_model(spark, sf001).collect()
    yes, no = ([r.probability for r in rows if r.bought_again is b] for b in (True, False))
    won = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert won >= 0.55 * len(yes) * len(no)
    cut = V.ASKED_FROM - dt.timedelta(days=28)
    dates = {}
    for r in fact.where("Sales_Date IS NOT NULL AND Customer_ID IS NOT NULL").select("Customer_ID", "Sales_Date").collect():
        dates.setdefault(r[0], []).append(r[1])
    assert {r.Customer_ID: r.bought_again for r in rows} == {c: any(0 <= (d - V.ASKED_FROM).days < 28 for d in ds) for c, ds in dates.items() if min(ds) < V.ASKED_FROM}
    known = [ds for ds in dates.values() if min(ds) < cut]
    share = sum(any(cut <= d < V.ASKED_FROM for d in ds) for ds in known) / len(known)
    assert -sum(map(math.log, yes)) - sum(math.log(1 - p) for p in no) < -len(yes) * math.log(share) - len(no) * math.log(1 - share)
