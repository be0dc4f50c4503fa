"""Streaming jobs on landing folders built here: schema gate, restarts, load
order across micro-batches, and the streamed fact against the batch fact."""

from __future__ import annotations

from pyspark.sql import functions as F
from strata.sources.raw import TXN_RAW_SCHEMA, read_source
from strata.streaming.silver import SILVER_STREAM_SCHEMA, run_silver_stream
from strata.streaming.sources import stream_files


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def land_by_month(raw, landing: str, months: list[str]) -> None:
    """Write the raw loads of each month as its own file set, oldest first."""
    for m in months:
        part = raw.where(F.date_format("ingestion_timestamp", "yyyy-MM") == m)
        part.coalesce(1).write.parquet(f"{landing}/{m}")


def test_silver_stream_keeps_earliest_load_across_batches(spark, sf001, scratch_dir):
    from strata.streaming.silver import SILVER_STREAM_CLEAN_SQL
    from helpers import duckdb_rows, norm_rows

    raw = read_source(spark, sf001, "txn_raw")
    months = sorted(r[0] for r in raw.select(F.date_format("ingestion_timestamp", "yyyy-MM")).distinct().collect())
    landing = f"{scratch_dir}/landing"
    land_by_month(raw, landing, months)
    root = f"{scratch_dir}/silver"
    path = run_silver_stream(spark, stream_files(spark, landing, TXN_RAW_SCHEMA, max_files_per_trigger=3), root)
    path = run_silver_stream(spark, stream_files(spark, landing, TXN_RAW_SCHEMA, max_files_per_trigger=3), root)
    got = norm_rows(spark.read.schema(SILVER_STREAM_SCHEMA).parquet(path).collect())
    assert got == norm_rows(duckdb_rows(SILVER_STREAM_CLEAN_SQL, sf001))
