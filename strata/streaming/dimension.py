"""Streaming type-2 merge of the customer change feed, one change at a time.

Each micro-batch is applied as if its rows were merged one by one in
update_ts order (rows at the same instant ordered by location), each by the
single-update rule: NULL keys are skipped; an update not later than the
newest current version of its key is stale; a key without a current row
opens a version; otherwise current rows whose location differs (NULL on
either side is no change) close at the update time and one version opens.

Only the current rows of the keys in the batch can change, so the dimension
is split into untouched rows and, per key, its current rows plus its updates
of this batch. These are hash-partitioned and sorted by key in the JVM, and a
pandas function folds each task's keys in one pass over its Arrow batches.
A key's group holds its one or two current rows and its changes within one
micro-batch (bounded by the trigger size). The new dimension is committed
with the micro-batch id, so a batch replayed after a stop is skipped.
Micro-batches must arrive in time order (files of the feed in time order).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.scd import DIM_COLUMNS, OPEN_END_EPOCH_SECONDS, current_rows
from strata.session import fresh_folder, ship_package, use_utc
from strata.sources.raw import read_source
from strata.sources.tables import ParquetTable
from strata.streaming.sources import stream_source

# Times cross into pandas as epoch microseconds: the open end (year 9999) is
# outside pandas' nanosecond timestamp range.
FOLD_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Customer_Location", T.StringType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def _differs(old, new) -> bool:
    return old is not None and new is not None and old != new


def _text(x):
    return None if x is None or (isinstance(x, float) and x != x) else x


def fold_key(current: list, updates: list) -> list:
    """Apply one key's updates, (ts, location), in order to its current rows,
    [location, valid_from, valid_to, True]; returns all resulting rows."""
    end = OPEN_END_EPOCH_SECONDS * 1_000_000
    versions = [list(v) for v in current]
    for ts, loc in sorted(updates, key=lambda u: (u[0], u[1] is None, u[1] or "")):
        open_rows = [v for v in versions if v[3]]
        if open_rows:
            if ts <= max(v[1] for v in open_rows):
                continue
            closing = [v for v in open_rows if _differs(v[0], loc)]
            if not closing:
                continue
            for v in closing:
                v[2], v[3] = ts, False
        versions.append([loc, ts, end, True])
    return versions


def fold_partitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold every key of a partition whose rows arrive sorted by key; a key's
    rows may span Arrow batches, so the current key is carried over."""
    out_key, out_loc, out_from, out_to, out_cur = [], [], [], [], []
    key, current, updates = None, [], []

    def flush():
        for v in fold_key(current, updates):
            out_key.append(key)
            out_loc.append(v[0])
            out_from.append(v[1])
            out_to.append(v[2])
            out_cur.append(v[3])

    def frame():
        df = pd.DataFrame(
            {
                "Customer_ID": pd.array(out_key, dtype="int64"),
                "Customer_Location": out_loc,
                "valid_from": pd.array(out_from, dtype="int64"),
                "valid_to": pd.array(out_to, dtype="int64"),
                "is_current": pd.array(out_cur, dtype="bool"),
            }
        )
        for lst in (out_key, out_loc, out_from, out_to, out_cur):
            lst.clear()
        return df

    for pdf in batches:
        keys = pdf["Customer_ID"].tolist()
        kinds = pdf["kind"].tolist()
        locs = [_text(x) for x in pdf["Customer_Location"].tolist()]
        starts = pdf["valid_from"].tolist()
        ends = pdf["valid_to"].tolist()
        for i, k in enumerate(keys):
            if k != key:
                if key is not None:
                    flush()
                key, current, updates = k, [], []
            if kinds[i] == 0:
                current.append([locs[i], int(starts[i]), int(ends[i]), True])
            else:
                updates.append((int(starts[i]), locs[i]))
        if len(out_key) >= 10000:
            yield frame()
    if key is not None:
        flush()
    yield frame()


def apply_in_order(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """The dimension after applying ``updates`` one at a time in time order."""
    cur = current_rows(dim)
    # Changes that can never alter a key's state are dropped in the JVM before
    # the fold: exact repeats, and changes not later than the key's newest
    # current version (that bound only grows as changes apply).
    newest = cur.groupBy("Customer_ID").agg(F.max("valid_from").alias("__v0"))
    ups = (
        updates.where(F.col("Customer_ID").isNotNull())
        .dropDuplicates(["Customer_ID", "Customer_Location", "update_ts"])
        .join(newest, "Customer_ID", "left")
        .where(F.col("__v0").isNull() | (F.col("update_ts") > F.col("__v0")))
        .drop("__v0")
    )
    keys = ups.select("Customer_ID").distinct()
    touched_cur = cur.join(keys, "Customer_ID", "left_semi")
    # Rows that cannot change: every row of keys without updates, and the
    # closed rows of keys with updates.
    untouched = dim.join(keys, "Customer_ID", "left_anti").unionByName(
        dim.where(~F.col("is_current")).join(keys, "Customer_ID", "left_semi")
    )
    work = touched_cur.select(
        "Customer_ID", F.lit(0).alias("kind"), "Customer_Location",
        F.unix_micros("valid_from").alias("valid_from"), F.unix_micros("valid_to").alias("valid_to"), "is_current",
    ).unionByName(
        ups.select(
            "Customer_ID", F.lit(1).alias("kind"), "Customer_Location", F.unix_micros("update_ts").alias("valid_from"),
            F.lit(None).cast("long").alias("valid_to"), F.lit(None).cast("boolean").alias("is_current"),
        )
    )
    # Hash-partition by key and sort inside each task (JVM side), then fold each
    # task's keys in one pass over its Arrow batches.
    ordered = work.repartition("Customer_ID").sortWithinPartitions("Customer_ID")
    folded = ordered.mapInPandas(fold_partitions, FOLD_SCHEMA).select(
        "Customer_ID", "Customer_Location",
        F.timestamp_micros("valid_from").alias("valid_from"), F.timestamp_micros("valid_to").alias("valid_to"),
        "is_current",
    )
    return untouched.select(*DIM_COLUMNS).unionByName(folded)


def merge_batch(batch: DataFrame, epoch_id: int, dim: ParquetTable) -> None:
    snap = dim.snapshot()
    done = snap.properties.get("stream_epoch") if snap else None
    if done is not None and epoch_id <= int(done):
        return
    dim.overwrite(apply_in_order(dim.read(), batch), properties={"stream_epoch": str(epoch_id)}, operation="stream_merge")


def start_dimension_stream(spark: SparkSession, updates_stream: DataFrame, dim: ParquetTable, checkpoint: str):
    return (
        updates_stream.writeStream.foreachBatch(lambda df, epoch: merge_batch(df, epoch, dim))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def dim_customer_stream_merge(spark: SparkSession, source: str) -> DataFrame:
    """Stream the change feed into a copy of the customer dimension; a restart
    from the checkpoint finds nothing new."""
    use_utc(spark)
    ship_package(spark)
    root = fresh_folder(spark, "dim_stream")
    dim = ParquetTable(spark, f"{root}/dim_customer")
    dim.overwrite(read_source(spark, source, "customer_dim"))
    for _ in range(2):
        start_dimension_stream(spark, stream_source(spark, source, "customer_updates"), dim, f"{root}/_checkpoint").awaitTermination()
    return dim.read()
