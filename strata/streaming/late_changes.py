"""Customer changes that may arrive in any order, put in their place in the history.

Every start and end that is known of a customer is kept in a table of points: the versions of the
dimension as it stood, and all changes that arrived since. Each micro-batch adds its changes there
and then rebuilds the history of just the customers it touches, so a change older than those
already applied splits the version it falls into. A batch that runs again after a stop finds its
changes stored, and building a history twice gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import replace_keys
from strata.operators.scd import timelines
from strata.plans.dimension_merge import dimension_layout, store_dimension
from strata.session import fresh_folder, use_utc
from strata.sources.raw import read_source
from strata.sources.tables import ParquetTable
from strata.streaming.sources import stream_source


def recorded_points(dim: DataFrame) -> DataFrame:
    """The versions of a dimension as points."""
    return dim.select("Customer_ID", "Customer_Location", F.col("valid_from").alias("at"), F.col("valid_to").alias("until"), F.lit(True).alias("recorded"))


def apply_arrivals(batch: DataFrame, epoch: int, points: ParquetTable, dimension: ParquetTable) -> None:
    """Store a micro-batch of changes and rebuild the history of its customers."""
    stored = dimension.snapshot().properties.get("epoch")
    if stored is not None and epoch <= int(stored):
        return
    changes = batch.where(F.col("Customer_ID").isNotNull()).select(
        "Customer_ID", "Customer_Location", F.col("update_ts").alias("at"), F.lit(None).cast("timestamp").alias("until"), F.lit(False).alias("recorded"))
    points.append(changes.distinct(), [f"epoch {epoch}"])
    touched = batch.select("Customer_ID").distinct()
    replace_keys(dimension, timelines(points.read().join(touched, "Customer_ID", "left_semi")), "Customer_ID", dimension_layout, {"epoch": str(epoch)})


def start_arrivals_stream(arrivals: DataFrame, points: ParquetTable, dimension: ParquetTable, checkpoint: str):
    """Apply what has arrived since the last run."""
    writer = arrivals.writeStream.foreachBatch(lambda batch, epoch: apply_arrivals(batch, epoch, points, dimension))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def open_history(spark: SparkSession, dim: DataFrame, folder: str) -> tuple[ParquetTable, ParquetTable]:
    """A stored copy of a dimension and the table of its points."""
    points, dimension = ParquetTable(spark, f"{folder}/points"), ParquetTable(spark, f"{folder}/dim_customer")
    store_dimension(dimension, dim)
    points.overwrite(recorded_points(dim))
    return points, dimension


def dim_customer_late_changes(spark: SparkSession, source: str) -> DataFrame:
    """Stream the feed of late deliveries into a copy of the customer dimension and return it."""
    folder = fresh_folder(use_utc(spark), "late_changes")
    points, dimension = open_history(spark, read_source(spark, source, "customer_dim"), folder)
    start_arrivals_stream(stream_source(spark, source, "customer_change_arrivals"), points, dimension, f"{folder}/_checkpoint").awaitTermination()
    return dimension.read()
