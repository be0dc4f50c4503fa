"""Streaming bronze landing: newly arriving raw files appended exactly once.

The stream carries the paths of new files (their contents are not read by the
stream). Each micro-batch checks every file's Parquet footer against the
declared schema, appends the rows of fitting files, read with that schema, to
the bronze table, and records misfits in a set-aside table instead of reading
them. The bronze commit carries the micro-batch id, so a batch that is
replayed after a stop (committed to the table but not yet to the stream
checkpoint) is recognised and skipped: no file is lost or appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.plans.sql import RAW_SQL
from strata.session import fresh_folder
from strata.sources.raw import TXN_RAW_SCHEMA, source_path
from strata.sources.tables import ParquetTable
from strata.streaming.sources import stream_file_paths

SET_ASIDE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("file_schema", T.StringType())]
)


def fits(file_schema: T.StructType, declared: T.StructType) -> bool:
    """A file fits when it has every declared column with the declared type."""
    have = {f.name: f.dataType for f in file_schema.fields}
    return all(have.get(f.name) == f.dataType for f in declared.fields)


def land_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch_id: int,
    bronze: ParquetTable,
    set_aside: ParquetTable,
    schema: T.StructType,
) -> None:
    batch_id = f"stream-{epoch_id}"
    snap = bronze.snapshot()
    if snap is not None and batch_id in snap.batches:
        return
    # One row per new file, bounded by the trigger's file limit.
    files = [r.path for r in batch.collect()]
    good, bad = [], []
    for f in files:
        s = spark.read.parquet(f).schema
        (good if fits(s, schema) else bad).append((f, s.simpleString()))
    if bad:
        set_aside.append(spark.createDataFrame(bad, SET_ASIDE_SCHEMA), [batch_id])
    rows = (
        spark.read.schema(schema).parquet(*[f for f, _ in good])
        if good
        else spark.createDataFrame([], schema)
    )
    bronze.append(rows.select(*[f.name for f in schema.fields]), [batch_id])


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze: ParquetTable,
    set_aside: ParquetTable,
    checkpoint: str,
    schema: T.StructType = TXN_RAW_SCHEMA,
    max_files_per_trigger: int | None = None,
):
    """Start the landing stream (available-now trigger: process what has
    arrived, then stop). Returns the StreamingQuery."""
    stream = stream_file_paths(spark, landing, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: land_batch(spark, df, epoch, bronze, set_aside, schema))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


BRONZE_STREAM_INGEST_SQL = RAW_SQL


def bronze_stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream the raw feed's files into a new bronze table, then start the
    stream again from its checkpoint (a restart), which finds nothing new."""
    root = fresh_folder(spark, "bronze_stream")
    bronze = ParquetTable(spark, f"{root}/bronze")
    set_aside = ParquetTable(spark, f"{root}/set_aside")
    for _ in range(2):
        q = start_bronze_stream(spark, source_path(source, "txn_raw"), bronze, set_aside, f"{root}/_checkpoint")
        q.awaitTermination()
    if not bronze.exists():
        return spark.createDataFrame([], TXN_RAW_SCHEMA)
    return bronze.read()
