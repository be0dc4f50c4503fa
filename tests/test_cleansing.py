"""Golden cases for parsing, cleansing, the fact and the calendar, on small
rows built here (made up for the test), including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.timestamps import matched_layout, parse_timestamp
from strata.operators.cleanse import impute_median
from strata.operators.star import daily_fact, date_dimension
from strata.plans.lakehouse import clean_transactions
from strata.sources.raw import TXN_RAW_SCHEMA

LOAD = dt.datetime(2024, 3, 10, 2, 0)


def raw_rows(spark, rows):
    """Raw rows (id, customer, product, text, quantity, price, location, copies)."""
    out = []
    for tid, c, p, ts, q, price, loc, copies in rows:
        out += [(tid, c, p, ts, q, price, loc, LOAD)] * copies
    return spark.createDataFrame(out, TXN_RAW_SCHEMA)


CLEANSING_ROWS = [
    ("t01", 1, 10, "2024-03-01 09:30:15", 2, 10.0, "Texas", 1),
    ("t02", 1, 10, "03/01/2024 18:45", 1, 20.0, "Florida", 1),
    ("t03", 2, 10, "2024/03/03", 3, None, "Texas", 1),
    ("t04", 2, 10, "02-Mar-2024 07:00:00", 1, 30.0, "Georgia", 1),
    ("t05", 3, 10, "2024/03/03", 1, 40.0, "Arizona", 1),
    ("t06", 3, 10, "2024/03/04", -2, 99.0, "Texas", 1),
    ("t07", 3, 10, "2024/03/05", 0, 99.0, "Texas", 1),
    ("t08", 3, 10, "2024/03/05", None, 99.0, "Texas", 1),
    ("t09", 4, 20, "n/a", 2, None, "Colorado", 1),
    ("t10", 5, 30, "2024/03/01", 1, 5.0, "Illinois", 3),
    ("t11", 5, 30, "2024/03/02", 1, 7.0, "Illinois", 1),
    ("t12", 5, 30, "2024/03/02", 1, 9.0, "Illinois", 1),
    ("t13", 5, 30, "2024/03/02", 2, None, "Washington", 1),
    ("t14", 6, None, "2024/03/01", 1, 8.0, "Texas", 1),
    ("t15", 6, None, "2024/03/01", 1, None, "Texas", 1),
]


def test_parse_layouts_and_near_misses(spark):
    cases = {
        "2024-03-05 14:07:09": (dt.datetime(2024, 3, 5, 14, 7, 9), 0),
        "03/05/2024 14:07": (dt.datetime(2024, 3, 5, 14, 7), 1),
        "2024/03/05": (dt.datetime(2024, 3, 5), 2),
        "05-MAR-2024 14:07:09": (dt.datetime(2024, 3, 5, 14, 7, 9), 3),
        "05-mar-2024 14:07:09": (dt.datetime(2024, 3, 5, 14, 7, 9), 3),
        "2024/02/30": (None, None),
        "2024-03-05": (None, None),
        "2024-03-05 24:00:00": (None, None),
        "2024-03-05 14:07:09.123": (None, None),
        "05-March-2024 14:07:09": (None, None),
        "": (None, None),
        "3/5/2024 14:07": (None, None),
        " 2024/03/05": (None, None),
        "2024/03/05 ": (None, None),
        "24/03/05": (None, None),
        "2024-03-05T14:07:09Z": (None, None),
        "1709647629": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.t, r.l) for r in df.select("s", parse_timestamp("s").alias("t"), matched_layout("s").alias("l")).collect()}
    assert got == cases


def test_silver_rules_in_order(spark):
    silver = clean_transactions(raw_rows(spark, CLEANSING_ROWS))
    rows = {r.Transaction_ID: r for r in silver.collect()}
    assert sorted(rows) == ["t01", "t02", "t03", "t04", "t05", "t09", "t10", "t11", "t12", "t13", "t14", "t15"]
    assert rows["t03"].Price == 20.0  # lower median of 10, 20, 30, 40
    assert rows["t13"].Price == 5.0  # median taken before de-duplication
    assert rows["t09"].Price is None and rows["t09"].Timestamp is None
    assert rows["t15"].Price is None  # NULL product never matches a median
    assert rows["t02"].Timestamp == dt.datetime(2024, 3, 1, 18, 45)
    assert silver.columns[0] == "Product_ID"


def test_daily_fact_golden(spark):
    fact = daily_fact(clean_transactions(raw_rows(spark, CLEANSING_ROWS)))
    got = {(r.Sales_Date, r.Customer_ID, r.Product_ID): (r.Total_Quantity, r.Total_Revenue) for r in fact.collect()}
    d = dt.date
    assert got == {
        (d(2024, 3, 1), 1, 10): (3, 40.0),
        (d(2024, 3, 1), 5, 30): (1, 5.0),
        (d(2024, 3, 1), 6, None): (2, 8.0),
        (d(2024, 3, 2), 2, 10): (1, 30.0),
        (d(2024, 3, 2), 5, 30): (4, 26.0),
        (d(2024, 3, 3), 2, 10): (3, 60.0),
        (d(2024, 3, 3), 3, 10): (1, 40.0),
        (None, 4, 20): (2, None),
    }


def test_calendar_fills_gaps(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 2, 28),), (dt.date(2024, 3, 3),), (None,)], "Sales_Date date"
    )
    cal = [tuple(r) for r in date_dimension(fact).orderBy("Date").collect()]
    assert cal == [
        (dt.date(2024, 2, 28), 20240228, 2024, 2, "February", 1, 28, 4, "Wednesday", False),
        (dt.date(2024, 2, 29), 20240229, 2024, 2, "February", 1, 29, 5, "Thursday", False),
        (dt.date(2024, 3, 1), 20240301, 2024, 3, "March", 1, 1, 6, "Friday", False),
        (dt.date(2024, 3, 2), 20240302, 2024, 3, "March", 1, 2, 7, "Saturday", True),
        (dt.date(2024, 3, 3), 20240303, 2024, 3, "March", 1, 3, 1, "Sunday", True),
    ]


def test_calendar_of_empty_or_undated_fact_is_empty(spark):
    empty = spark.createDataFrame([], "Sales_Date date")
    undated = spark.createDataFrame([(None,)], "Sales_Date date")
    assert date_dimension(empty).count() == 0
    assert date_dimension(undated).count() == 0


def test_fact_totals_equal_silver_totals(spark, sf001):
    from strata.plans.lakehouse import Lakehouse

    lake = Lakehouse(spark, sf001)
    s = lake.silver().agg(F.sum("Quantity"), F.sum(F.col("Quantity") * F.col("Price"))).first()
    f = lake.fact().agg(F.sum("Total_Quantity"), F.sum("Total_Revenue")).first()
    assert s[0] == f[0]
    assert abs(s[1] - f[1]) < 1e-6 * abs(s[1])


def test_silver_does_not_depend_on_partitioning(spark):
    raw = raw_rows(spark, CLEANSING_ROWS)
    a = sorted(map(tuple, clean_transactions(raw.repartition(1)).collect()), key=str)
    b = sorted(map(tuple, clean_transactions(raw.repartition(7)).collect()), key=str)
    assert a == b


def test_rows_of_a_frequent_product_stay_in_many_tasks(spark, scratch_dir):
    # With a low threshold, a few rows stand for a table whose medians Spark would not broadcast by its estimate.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 40000, 1, 8).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 1000).alias("Product_ID"), F.when(F.col("id") % 7 > 0, F.col("id").cast("double")).alias("Price"))
        impute_median(rows).withColumn("task", F.spark_partition_id()).write.parquet(scratch_dir)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    filled = spark.read.parquet(scratch_dir)
    assert filled.where("Price is null").count() == 0 and filled.count() == 40000
    assert filled.where("Product_ID = 7").select("task").distinct().count() > 1
