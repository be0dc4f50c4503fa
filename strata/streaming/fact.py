"""Streaming daily fact from the cleaned transaction stream.

The aggregation keeps running totals per (Sales_Date, Customer_ID, Product_ID)
in the checkpointed state store; revenue is summed in whole cents. There is no
watermark, so a row counts however late it arrives (late rows of 80-90 days
are normal in this feed) and rows without a time form the NULL date.

Each micro-batch emits the updated groups with their new totals. The sink
rewrites only the date partitions these groups fall in: stored rows of those
dates that were not updated are kept, updated ones replaced. Totals (not
deltas) are written, so replaying a micro-batch after a stop writes the same
rows again and the table stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.star import FACT_COLUMNS, daily_fact, from_cents, revenue_cents
from strata.plans.lakehouse import fact_layout
from strata.session import fresh_folder, use_utc
from strata.streaming.silver import SILVER_STREAM_CLEAN_SQL
from strata.sources.tables import ParquetTable
from strata.streaming.silver import SILVER_STREAM_SCHEMA, run_silver_stream
from strata.streaming.sources import stream_files, stream_source

FACT_KEYS = ["Sales_Date", "Customer_ID", "Product_ID"]


def fact_stream(silver_stream: DataFrame) -> DataFrame:
    return (
        silver_stream.groupBy(F.to_date("Timestamp").alias("Sales_Date"), "Customer_ID", "Product_ID")
        .agg(
            F.sum(F.col("Quantity").cast("long")).alias("Total_Quantity"),
            F.sum(revenue_cents()).alias("__rev_cents"),
        )
        .select(*FACT_KEYS, "Total_Quantity", from_cents(F.col("__rev_cents")).alias("Total_Revenue"))
    )


def publish_batch(batch: DataFrame, epoch_id: int, fact: ParquetTable) -> None:
    """Write the updated groups into the date-partitioned fact table."""
    batch = batch.select(*FACT_COLUMNS)
    if not fact.exists():
        fact.overwrite(fact_layout(batch), ["Sales_Date"], properties={"epoch": str(epoch_id)})
        return
    # Dates touched by this batch: at most one per calendar day, so the list
    # is bounded by the time span and becomes a partition filter on the read.
    dates = [r[0] for r in batch.select("Sales_Date").distinct().collect()]
    if not dates:
        return
    known = [d for d in dates if d is not None]
    in_dates = F.col("Sales_Date").isin(known) if known else F.lit(False)
    if None in dates:
        in_dates = in_dates | F.col("Sales_Date").isNull()
    stored = fact.read().where(in_dates)
    keep = stored.join(
        batch.select(*FACT_KEYS),
        [stored[k].eqNullSafe(batch[k]) for k in FACT_KEYS],
        "left_anti",
    )
    fact.replace_partitions(keep.unionByName(batch), properties={"epoch": str(epoch_id)})


def start_fact_stream(spark: SparkSession, silver_stream: DataFrame, fact: ParquetTable, checkpoint: str):
    return (
        fact_stream(silver_stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: publish_batch(df, epoch, fact))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# The daily fact over the streamed silver (earliest copy per id, no price filling).
FACT_SALES_STREAM_AGGREGATE_SQL = f"""SELECT CAST(Timestamp AS DATE) AS Sales_Date, Customer_ID, Product_ID,
       CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity,
       CAST(SUM(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS Total_Revenue
FROM ({SILVER_STREAM_CLEAN_SQL}) silver
GROUP BY ALL"""


def fact_sales_stream_aggregate(spark: SparkSession, source: str) -> DataFrame:
    """Run the silver stream over the raw feed, then the fact stream over its
    output, and restart the fact stream once from its checkpoint."""
    use_utc(spark)
    root = fresh_folder(spark, "fact_stream")
    silver_path = run_silver_stream(spark, stream_source(spark, source, "txn_raw"), f"{root}/silver_stream")
    fact = ParquetTable(spark, f"{root}/fact_sales")
    for _ in range(2):
        start_fact_stream(
            spark, stream_files(spark, silver_path, SILVER_STREAM_SCHEMA), fact, f"{root}/_ck_fact"
        ).awaitTermination()
    if not fact.exists():
        return spark.createDataFrame([], "Sales_Date date, Customer_ID bigint, Product_ID bigint, Total_Quantity bigint, Total_Revenue double")
    return fact.read()


# --- the fact without late rows ----------------------------------------------

#: Days after its event within which a sale still counts as on time.
LATE_AFTER_DAYS = 30


def is_late(days: int = LATE_AFTER_DAYS):
    """Whether a row was loaded more than ``days`` times 24 hours after its event; never without an event time."""
    waited = F.unix_micros("ingestion_timestamp") - F.unix_micros("Timestamp")
    return F.coalesce(waited > F.lit(days * 24 * 3600 * 1_000_000), F.lit(False))


def add_totals(table: ParquetTable, sales: DataFrame, epoch: int) -> None:
    """Add a micro-batch of sales to the stored totals of its dates.

    The totals are the only state, so nothing is held for days that get no more rows. The epoch is
    committed with them: a micro-batch that runs again is not added twice."""
    if table.exists() and epoch <= int(table.snapshot().properties["epoch"]):
        return
    cents = F.round(F.col("Total_Revenue") * 100).cast("long")
    new = daily_fact(sales)
    if table.exists():
        days = new.select(F.col("Sales_Date").alias("day")).distinct()
        stored = table.read().join(F.broadcast(days), F.col("Sales_Date").eqNullSafe(F.col("day")), "left_semi")  # one row for each day
        both = stored.unionByName(new).groupBy(*FACT_KEYS)
        new = both.agg(F.sum("Total_Quantity").alias("Total_Quantity"), from_cents(F.sum(cents)).alias("Total_Revenue"))
        table.replace_partitions(new.select(*FACT_COLUMNS), {"epoch": str(epoch)})
    else:
        table.overwrite(fact_layout(new), ["Sales_Date"], properties={"epoch": str(epoch)})


def start_split_stream(silver_stream: DataFrame, fact: ParquetTable, late: ParquetTable, checkpoint: str, days: int = LATE_AFTER_DAYS):
    """Keep the fact of all sales on time, and beside it the totals of those that came too late."""

    def publish(batch: DataFrame, epoch: int) -> None:
        add_totals(fact, batch.where(~is_late(days)), epoch)
        add_totals(late, batch.where(is_late(days)), epoch)

    return silver_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


FACT_SALES_STREAM_WATERMARKED_SQL = f"""SELECT COALESCE(ingestion_timestamp > Timestamp + INTERVAL 720 HOUR, false) AS late,
       CAST(Timestamp AS DATE) AS Sales_Date, Customer_ID, Product_ID, CAST(SUM(Quantity) AS BIGINT) AS Total_Quantity,
       CAST(SUM(CAST(Quantity AS BIGINT) * CAST(round(Price * 100) AS BIGINT)) AS DOUBLE) / 100 AS Total_Revenue
FROM ({SILVER_STREAM_CLEAN_SQL}) silver
GROUP BY ALL"""


def fact_sales_stream_watermarked(spark: SparkSession, source: str) -> DataFrame:
    """Stream cleaned sales into the fact and the totals of late rows; returns both, told apart by ``late``."""
    folder = fresh_folder(use_utc(spark), "split_fact")
    silver_path = run_silver_stream(spark, stream_source(spark, source, "txn_raw"), f"{folder}/silver_stream")
    fact, late = ParquetTable(spark, f"{folder}/fact_sales"), ParquetTable(spark, f"{folder}/late_sales")
    start_split_stream(stream_files(spark, silver_path, SILVER_STREAM_SCHEMA), fact, late, f"{folder}/_checkpoint").awaitTermination()
    if not fact.exists():
        return spark.createDataFrame([], "late boolean, Sales_Date date, Customer_ID bigint, Product_ID bigint, Total_Quantity bigint, Total_Revenue double")
    parts = [table.read().select(F.lit(flag).alias("late"), *FACT_COLUMNS) for flag, table in ((False, fact), (True, late))]
    return parts[0].unionByName(parts[1])
