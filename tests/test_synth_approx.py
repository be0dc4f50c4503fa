"""Seeded defect injection (rates and laws), sampling, the approximate
aggregates against exact brute force, and the test-data generator."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from strata.functions.timestamps import FEED_LAYOUTS
from strata.operators.synth import LAYOUT_SHARES, generate_transactions, sample_rows
from strata.plans import customer_jobs, gold_jobs, synth_jobs
from strata.plans.lakehouse import Lakehouse, clean_transactions


def test_negative_quantities_rate_and_law(spark, sf001):
    df = synth_jobs.inject_negative_quantities(spark, sf001)
    r = df.agg(
        F.sum(F.when(F.col("base_quantity") > 0, 1).otherwise(0)).alias("m"),
        F.sum(F.when((F.col("base_quantity") > 0) & (F.col("Quantity") < 0), 1).otherwise(0)).alias("neg"),
        F.sum(F.when(F.abs("Quantity") != F.col("base_quantity"), 1).otherwise(0)).alias("bad"),
    ).first()
    assert r.bad == 0
    assert abs(r.neg / r.m - 0.05) <= 4 * math.sqrt(0.0475 / r.m)


def test_null_prices_rate_and_law(spark, sf001):
    items = spark.read.parquet(f"{sf001}/lineitem.parquet")
    df = synth_jobs.inject_null_prices(spark, sf001)
    m = items.where(F.col("l_extendedprice").isNotNull()).count()
    blanked = df.where(F.col("Price").isNull()).count()
    assert abs(blanked / m - 0.05) <= 4 * math.sqrt(0.0475 / m)
    assert df.count() == items.count()


def test_timestamp_formats_shares_and_round_trip(spark, sf001):
    df = synth_jobs.inject_timestamp_formats(spark, sf001)
    n = df.count()
    shares = {r.layout: r["count"] / n for r in df.groupBy("layout").count().collect()}
    for i, s in enumerate(LAYOUT_SHARES):
        assert abs(shares.get(i, 0.0) - s) <= 4 * math.sqrt(s * (1 - s) / n)
    trunc = {0: "second", 1: "minute", 2: "day", 3: "second"}
    for i, fmt in enumerate(FEED_LAYOUTS):
        bad = (
            df.where(F.col("layout") == i)
            .where(F.try_to_timestamp("Timestamp_text", F.lit(fmt)) != F.date_trunc(trunc[i], "ts"))
            .count()
        )
        assert bad == 0


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    a = synth_jobs.inject_null_prices(spark, sf001)
    b = a.repartition(13)
    key = ["l_orderkey", "l_linenumber", "Price"]
    assert sorted(map(tuple, a.select(key).collect()), key=str) == sorted(map(tuple, b.select(key).collect()), key=str)


def test_sample_customers_size_and_repeatability(spark, sf001):
    cur = customer_jobs.current_customer_versions(spark, sf001)
    n = cur.count()
    s1 = customer_jobs.sample_customers(spark, sf001).collect()
    s2 = sample_rows(cur.repartition(5), 0.10, 42, key=cur.columns).collect()
    assert abs(len(s1) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert sorted(map(tuple, s1), key=str) == sorted(map(tuple, s2), key=str)


def lower_quantile_rank(values, q):
    """0-based rank of the smallest value with at least q of the values <= it."""
    return max(0, math.ceil(q * len(values)) - 1)


def test_price_quantiles_within_allowed_rank_error(spark, sf001):
    lake = Lakehouse(spark, sf001)
    prices = defaultdict(list)
    for r in lake.silver().where("Price IS NOT NULL AND Product_ID IS NOT NULL").select("Product_ID", "Price").collect():
        prices[r.Product_ID].append(r.Price)
    got = gold_jobs.product_price_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = sorted(prices[r.Product_ID])
        assert r.priced_rows == len(vals) and r.p25 <= r.p50 <= r.p75
        tol = math.ceil(len(vals) / 1000)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            want = lower_quantile_rank(vals, q)
            positions = [i for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - want) for p in positions) <= tol


def test_daily_active_customers_within_error(spark, sf001):
    lake = Lakehouse(spark, sf001)
    exact = {
        r.Sales_Date: r.n
        for r in lake.fact().where("Sales_Date IS NOT NULL").groupBy("Sales_Date")
        .agg(F.countDistinct("Customer_ID").alias("n")).collect()
    }
    got = {r.Sales_Date: r.customers for r in gold_jobs.daily_active_customers_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (2 if n < 40 else 0.05 * n)


def test_generator_rates_and_cleaning(spark):
    raw = generate_transactions(spark, 20000, seed=3)
    n = raw.count()
    assert raw.select("Transaction_ID").distinct().count() == n
    neg = raw.where("Quantity < 0").count() / n
    nulls = raw.where("Price IS NULL").count() / n
    assert abs(neg - 0.05) < 0.01 and abs(nulls - 0.05) < 0.01
    silver = clean_transactions(raw.withColumn("ingestion_timestamp", F.current_timestamp()))
    assert silver.where("Timestamp IS NULL").count() == 0
    assert silver.count() == raw.where("Quantity > 0").count()


def test_learned_price_model_beats_product_median_on_held_out_rows(spark, sf001):
    from strata.functions.draws import uniform
    from strata.functions.timestamps import parse_timestamp
    from strata.operators.cleanse import group_median
    from strata.operators.price_model import fit, predict
    from strata.sources.raw import read_source

    raw = read_source(spark, sf001, "txn_raw").where("Quantity > 0 AND Price > 0")
    raw = raw.withColumn("__ts", parse_timestamp("Timestamp"))
    products = read_source(spark, sf001, "product_ref")
    held_out = uniform(11, "holdout", "Transaction_ID", "ingestion_timestamp") < 0.1
    train, test = raw.where(~held_out), raw.where(held_out)
    model = fit(train, products)
    med = group_median(train, "Product_ID", "Price", out="__med")
    overall = train.agg(F.percentile_approx("Price", 0.5)).first()[0]
    scored = predict(test, products, model).join(med, "Product_ID", "left")
    errs = scored.agg(
        F.avg(F.abs(F.col("__pred") - F.col("Price"))).alias("model"),
        F.avg(F.abs(F.coalesce("__med", F.lit(overall)) - F.col("Price"))).alias("median"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errs.n > 1000
    assert errs.model < errs.median


def test_learned_imputation_fills_only_missing_prices(spark, sf0001):
    out = gold_jobs.price_imputation_learned(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/txn_raw.parquet").where("Quantity > 0")
    assert out.count() == raw.count()
    assert out.where("imputed AND Price IS NULL").count() == 0
    cents = F.sum(F.round(F.col("Price") * 100).cast("long"))
    assert out.where("NOT imputed").select(cents).first()[0] == raw.select(cents).first()[0]


def test_rows_of_a_frequent_level_are_looked_up_by_many_tasks(spark, monkeypatch):
    from strata.operators import price_model

    monkeypatch.setattr(price_model, "SENT_LEVELS", 1)
    levels = spark.range(50).select(F.col("id").alias("Customer_ID"), (F.col("id") / 2).alias("effect"), F.when(F.col("id") == 7, 5000).otherwise(1).alias("__rows"))
    customer = F.when(F.col("id") < 5000, 7).when(F.col("id") < 9000, F.lit(None)).otherwise(F.col("id") - 9000)
    rows = spark.range(9060).select(customer.cast("long").alias("Customer_ID"), F.col("id").alias("sale"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = price_model.join_levels(rows, levels.localCheckpoint(), "Customer_ID", "effect").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r.sale for r in found) == list(range(9060))
    assert all(r.effect == (r.Customer_ID / 2 if r.Customer_ID is not None and r.Customer_ID < 50 else None) for r in found)
    tasks = [r.task for r in found]
    assert max(tasks.count(t) for t in set(tasks)) < 2 * len(found) / len(set(tasks))
    assert len(set(tasks)) > 1
