"""Jobs that make test input for the cleansing rules from other tables:
mixed event-time layouts from event times, negative quantities and missing
prices from line items. Draws are hashes of a seed and the row's columns, so
the same rows are chosen at any partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.synth import inject_negatives, inject_nulls, mix_formats
from strata.session import use_utc
from strata.sources.raw import read_source

#: Columns that identify a line item row for the seeded draws.
LINEITEM_DRAW_KEY = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice", "l_quantity"]


def inject_timestamp_formats(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    """Event times rendered as text in one of the four feed layouts with the
    feed's shares (25%, 37.5%, 28.125%, 9.375%)."""
    events = read_source(use_utc(spark), source, "events").select(
        "event_id", F.col("ts").cast("timestamp").alias("ts")
    )
    return mix_formats(events, "ts", ["event_id", "ts"], seed).select("event_id", "ts", "layout", "Timestamp_text")


def inject_negative_quantities(spark: SparkSession, source: str, seed: int = 42, rate: float = 0.05) -> DataFrame:
    """Integer line-item quantities with a seeded 5% negated."""
    items = read_source(spark, source, "lineitem")
    base = items.withColumn("base_quantity", F.col("l_quantity").cast("int"))
    out = inject_negatives(base, "base_quantity", LINEITEM_DRAW_KEY, rate, seed, out="Quantity")
    return out.select("l_orderkey", "l_linenumber", "base_quantity", "Quantity")


def inject_null_prices(spark: SparkSession, source: str, seed: int = 42, rate: float = 0.05) -> DataFrame:
    """Line-item prices with a seeded 5% blanked."""
    items = read_source(spark, source, "lineitem")
    out = inject_nulls(items, "l_extendedprice", LINEITEM_DRAW_KEY, rate, seed, out="Price")
    return out.select("l_orderkey", "l_linenumber", "Price")
