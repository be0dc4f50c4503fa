"""Jobs on customers' buying habits and on how reports of past months changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import customers
from strata.operators.star import from_cents, revenue_cents
from strata.plans.lakehouse import SILVER_KEEP_ORDER, Lakehouse
from strata.plans.pipeline import clean_without_prices
from strata.plans.sql import FACT_SQL, PARSED_TIMESTAMP_SQL, RAW_SQL
from strata.session import fresh_folder, use_utc
from strata.sources.raw import read_source

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH bought AS (
    SELECT *, min(Sales_Date) OVER (PARTITION BY Customer_ID) AS first_date
    FROM ({FACT_SQL}) f WHERE Sales_Date IS NOT NULL AND Customer_ID IS NOT NULL),
sizes AS (SELECT date_trunc('month', first_date) AS cohort, count(DISTINCT Customer_ID) AS size FROM bought GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, Sales_Date) AS INTEGER) AS month_number,
       CAST(any_value(size) AS BIGINT) AS cohort_size, CAST(count(DISTINCT Customer_ID) AS BIGINT) AS customers,
       count(DISTINCT Customer_ID) / any_value(size) AS retention, sum(Total_Revenue) AS revenue
FROM bought JOIN sizes ON cohort = date_trunc('month', first_date)
GROUP BY cohort, month_number"""


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """How many of each month's new customers buy in the months after, and for how much."""
    return customers.cohort_retention(Lakehouse(spark, source).fact())


def customer_segments(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Every customer's habits, and which of ``k`` segments they put the customer in."""
    path = fresh_folder(spark, "customer-habits")
    customers.customer_habits(Lakehouse(spark, source).fact()).write.parquet(path)
    return customers.segment_customers(spark.read.parquet(path), k)


ASKED_FROM = dt.date(2025, 12, 1)


def customer_repurchase_model(spark: SparkSession, source: str, at: dt.date = ASKED_FROM) -> DataFrame:
    """How likely each customer is to buy within four weeks from ``at``, and whether it happened."""
    return customers.repurchase_probability(Lakehouse(spark, source).fact(), at)


MONTHLY_SALES_AS_KNOWN_SQL = f"""WITH clean AS (
    SELECT *, date_trunc('month', ingestion_timestamp) AS load_month
    FROM (SELECT Transaction_ID, Customer_ID, Product_ID, {PARSED_TIMESTAMP_SQL} AS Timestamp, Quantity, Price,
                 Customer_Location, ingestion_timestamp FROM ({RAW_SQL}) r WHERE Quantity > 0) k),
months AS (SELECT DISTINCT date_trunc('month', ingestion_timestamp) AS known_month FROM ({RAW_SQL}) r),
known AS (
    SELECT *, row_number() OVER (
        PARTITION BY known_month, Transaction_ID
        ORDER BY ingestion_timestamp DESC, Customer_ID DESC NULLS LAST, Product_ID DESC NULLS LAST,
                 Timestamp DESC NULLS LAST, Quantity DESC NULLS LAST, Price DESC NULLS LAST,
                 Customer_Location DESC NULLS LAST) AS rn
    FROM months JOIN clean ON load_month <= known_month)
SELECT CAST(known_month AS DATE) AS known_month, CAST(date_trunc('month', Timestamp) AS DATE) AS sales_month,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Quantity * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM known WHERE rn = 1 GROUP BY ALL"""


def sales_as_known(raw: DataFrame) -> DataFrame:
    """Each month's sales as they were known after every month of loads.

    A transaction's newest copy counts from the month that brought it until a later month brings another
    one. So every copy adds its numbers in its own month and takes those of the copy before off, and
    running sums over these changes give what was known. Loads without a time are left out."""
    loaded = raw.where(F.col("ingestion_timestamp").isNotNull())
    known_month = F.trunc(F.to_date("ingestion_timestamp"), "month")
    newest = F.max(F.struct(*SILVER_KEEP_ORDER)).alias("newest")
    copies = clean_without_prices(loaded).groupBy("Transaction_ID", known_month.alias("known_month")).agg(newest).select("Transaction_ID", "known_month", "newest.*")
    numbers = F.struct(
        F.trunc(F.to_date("Timestamp"), "month").alias("sales_month"), F.lit(1).alias("transactions"), F.col("Quantity").cast("long").alias("quantity"),
        revenue_cents().alias("cents"), F.col("Price").isNotNull().cast("int").alias("priced"),
    )
    before = F.lag("now").over(Window.partitionBy("Transaction_ID").orderBy("known_month"))
    changes = copies.select("Transaction_ID", "known_month", numbers.alias("now")).withColumn("before", before)
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("copy")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("copy")))
    rows = changes.select("known_month", F.explode(signed).alias("change")).where("change.copy IS NOT NULL")
    sums = ["transactions", "quantity", "cents", "priced"]
    monthly = rows.groupBy("known_month", F.col("change.copy.sales_month").alias("sales_month")).agg(*[F.sum(F.col("change.sign") * F.col(f"change.copy.{c}")).alias(c) for c in sums])
    # From here on there is one row for each pair of months.
    months = loaded.select(known_month.alias("month")).distinct()
    known = monthly.join(F.broadcast(months), F.col("month") >= F.col("known_month")).groupBy(F.col("month").alias("known_month"), "sales_month").agg(*[F.sum(c).alias(c) for c in sums])
    revenue = F.when(F.col("priced") > 0, from_cents(F.col("cents"))).alias("revenue")
    return known.where("transactions > 0").select("known_month", "sales_month", "transactions", "quantity", revenue)


def monthly_sales_as_known(spark: SparkSession, source: str) -> DataFrame:
    """What reports of each month said after every month of loads, with late rows and corrections as they came."""
    return sales_as_known(read_source(use_utc(spark), source, "txn_raw"))
