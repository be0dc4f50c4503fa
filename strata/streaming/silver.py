"""Streaming silver: parse, filter and drop transactions already seen.

Two chained streaming queries, both with JVM-side keyed state in the state
store (use the RocksDB provider for large feeds):

1. ``earliest``: per Transaction_ID a running ``min`` of the row packed as a
   struct that starts with the load time, in update mode. Each micro-batch
   emits, for the ids it touched, the earliest copy seen so far. Because the
   feed arrives in load order, that value never changes once an id's first
   load is in, however many copies later loads re-send. Emitted rows go to a
   staging folder, one sub-folder per micro-batch, overwritten if the batch is
   replayed after a stop.
2. ``first``: streams the staging folder and keeps the first row per id
   (``dropDuplicates``); all copies it can see of an id are equal, so the one
   it keeps is the earliest load's. Spark's file sink appends the result with
   its exactly-once metadata log.

No watermark is used, so no row is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleanse import keep_positive, parse_timestamps
from strata.plans.lakehouse import SILVER_COLUMNS
from strata.plans.sql import PARSED_TIMESTAMP_SQL, RAW_SQL
from strata.session import fresh_folder, use_utc
from strata.streaming.sources import stream_source

SILVER_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer_Location", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

#: Order of the packed row: earliest load first, then the other columns
#: ascending (NULL lowest), so the copy kept within a load is deterministic.
EARLIEST_ORDER = ["ingestion_timestamp", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price", "Customer_Location"]


def earliest_copies(bronze_stream: DataFrame) -> DataFrame:
    """Streaming: per id, the earliest kept copy seen so far (update mode)."""
    kept = bronze_stream.transform(parse_timestamps).transform(keep_positive)
    packed = F.struct(*[F.col(c) for c in EARLIEST_ORDER])
    return kept.groupBy("Transaction_ID").agg(F.min(packed).alias("__m")).select(
        *[F.col(c) if c == "Transaction_ID" else F.col(f"__m.{c}").alias(c) for c in SILVER_COLUMNS]
    )


def start_earliest_stream(spark: SparkSession, bronze_stream: DataFrame, staging: str, checkpoint: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging}/batch={epoch_id:012d}")

    return (
        earliest_copies(bronze_stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_first_stream(spark: SparkSession, staging: str, path: str, checkpoint: str):
    staged = spark.readStream.schema(SILVER_STREAM_SCHEMA).parquet(staging)
    return (
        staged.select(*SILVER_COLUMNS)
        .dropDuplicates(["Transaction_ID"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )


def run_silver_stream(spark: SparkSession, bronze_stream: DataFrame, root: str) -> str:
    """Run both stages over what has arrived; returns the silver folder."""
    use_utc(spark)
    start_earliest_stream(spark, bronze_stream, f"{root}/_staging", f"{root}/_ck_earliest").awaitTermination()
    start_first_stream(spark, f"{root}/_staging", f"{root}/silver", f"{root}/_ck_first").awaitTermination()
    return f"{root}/silver"


# Cleaned rows, one per id: the earliest load's copy (ties: the other columns
# ascending, NULLs first).
SILVER_STREAM_CLEAN_SQL = f"""SELECT Product_ID, Transaction_ID, Customer_ID, Timestamp, Quantity, Price,
       Customer_Location, ingestion_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Transaction_ID
        ORDER BY ingestion_timestamp ASC NULLS FIRST, Customer_ID ASC NULLS FIRST, Product_ID ASC NULLS FIRST,
                 Timestamp ASC NULLS FIRST, Quantity ASC NULLS FIRST, Price ASC NULLS FIRST,
                 Customer_Location ASC NULLS FIRST) AS rn
    FROM (SELECT Transaction_ID, Customer_ID, Product_ID, {PARSED_TIMESTAMP_SQL} AS Timestamp, Quantity, Price,
                 Customer_Location, ingestion_timestamp
          FROM ({RAW_SQL}) r WHERE Quantity > 0) k
) d WHERE rn = 1"""


def silver_stream_clean(spark: SparkSession, source: str) -> DataFrame:
    """Stream the raw feed into a cleaned table; a restart from the same
    checkpoints then finds nothing new."""
    use_utc(spark)
    root = fresh_folder(spark, "silver_stream")
    for _ in range(2):
        path = run_silver_stream(spark, stream_source(spark, source, "txn_raw"), root)
    return spark.read.schema(SILVER_STREAM_SCHEMA).parquet(path)
