"""What customers' purchases say about them: retention, segments and the chance of another purchase.

All functions read the daily fact; rows without a date or a customer are left out."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.star import cents, from_cents


def dated_purchases(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("Sales_Date").isNotNull() & F.col("Customer_ID").isNotNull())


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Of the customers first seen in a month, how many bought again each month after, and for how much."""
    month = F.trunc("Sales_Date", "month").alias("month")
    monthly = dated_purchases(fact).groupBy("Customer_ID", month).agg(F.sum(cents("Total_Revenue")).alias("cents"))
    first = F.min("month").over(Window.partitionBy("Customer_ID"))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", number).agg(F.count("*").alias("customers"), F.sum("cents").alias("cents"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of them buy in the first month
    sized = cohorts.withColumn("cohort_size", size)
    return sized.select("cohort_month", "month_number", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), from_cents(F.col("cents")).alias("revenue"))


def customer_habits(fact: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase (counted from the latest day of all), days with purchases, and revenue."""
    bought = dated_purchases(fact)
    habits = bought.groupBy("Customer_ID", "Sales_Date").agg(F.sum(cents("Total_Revenue")).alias("cents")).groupBy("Customer_ID").agg(
        F.max("Sales_Date").alias("latest"), F.count("*").alias("purchase_days"), from_cents(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue")
    )
    newest = bought.agg(F.max("Sales_Date")).first()[0]
    return habits.select("Customer_ID", F.datediff(F.lit(newest), "latest").alias("recency_days"), "purchase_days", "revenue")


def segment_customers(habits: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``segment`` (1 to ``k``), found by k-means over recency, purchase days and revenue.

    Each value counts as its logarithm, scaled to mean 0 and deviation 1, so that the few very large
    customers don't take all segments. ``habits`` should be a written table, since it is read
    in every round. No customers give no rows."""
    names = ["recency_days", "purchase_days", "revenue"]
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in names]
    spread = habits.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop)]).first()
    if spread[0] is None:
        return habits.withColumn("segment", F.lit(None).cast("int"))
    scaled = [((x - spread[2 * i]) / (spread[2 * i + 1] or 1.0)).alias(f"__{c}") for i, (x, c) in enumerate(zip(logs, names))]
    points = VectorAssembler(inputCols=[f"__{c}" for c in names], outputCol="__point").transform(habits.select("*", *scaled))
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="__point", predictionCol="__segment").fit(points)
    return model.transform(points).select(*habits.columns, (F.col("__segment") + 1).cast("int").alias("segment"))


FEATURES = ["since_last", "since_first", "days", "recent_days", "last_quarter_days", "spent", "products"]


def purchase_features(fact: DataFrame, at: dt.date, until: dt.date) -> DataFrame:
    """Per customer with a purchase before ``at``: ``FEATURES`` of these purchases, and ``again``, whether one follows before ``until``."""
    bought = dated_purchases(fact).where(F.col("Sales_Date") < F.lit(until))
    age = F.datediff(F.lit(at), F.col("Sales_Date"))
    daily = bought.groupBy("Customer_ID", age.alias("age")).agg(F.sum(cents("Total_Revenue")).alias("cents"), F.count("*").alias("items"))
    past = F.col("age") > 0

    def total(column: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(past, column)), F.lit(0)).cast("double"))

    features = {
        "since_last": F.log1p(F.min(F.when(past, F.col("age"))).cast("double")),
        "since_first": F.log1p(F.max("age").cast("double")),
        "days": total(F.lit(1)),
        "recent_days": total(F.when(F.col("age") <= 28, 1)),
        "last_quarter_days": total(F.when(F.col("age") <= 91, 1)),
        "spent": total(F.greatest("cents", F.lit(0))),
        "products": total(F.col("items")),
    }
    rows = daily.groupBy("Customer_ID").agg(F.max("age").alias("__oldest"), F.bool_or(~past).alias("again"), *[c.alias(n) for n, c in features.items()])
    return rows.where(F.col("__oldest") > 0).drop("__oldest")


def repurchase_probability(fact: DataFrame, at: dt.date, days: int = 28) -> DataFrame:
    """Per customer with a purchase before ``at``: the ``probability`` of another within ``days`` from then, and whether it came.

    A logistic model learns from what customers did in the ``days`` before ``at``, given all before
    that. Later purchases have no influence. If all customers did the same then, the
    probability is that share, with one customer of either kind added."""
    window = dt.timedelta(days=days)
    known = purchase_features(fact.where(F.col("Sales_Date") < F.lit(at)), at - window, at).withColumn("label", F.col("again").cast("double"))
    asked = purchase_features(fact, at, at + window)
    n, ones = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        return asked.select("Customer_ID", F.lit((ones + 1) / (n + 2)).alias("probability"), F.col("again").alias("bought_again"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="__features")
    model = LogisticRegression(featuresCol="__features", labelCol="label", regParam=0.001, probabilityCol="__p").fit(vectors.transform(known))
    return model.transform(vectors.transform(asked)).select("Customer_ID", vector_to_array("__p")[1].alias("probability"), F.col("again").alias("bought_again"))
