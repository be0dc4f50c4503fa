"""Data-quality profiles of the raw feed and the change feed.

All are per-load or per-key aggregates over the whole input. Distinct counts
are computed as two hash-aggregate levels (first by the distinct column), so
no group's values are ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.timestamps import matched_layout, parse_timestamp
from strata.operators.scd import current_rows

RAW_VALUE_COLUMNS = ["Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price", "Customer_Location"]


def count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def load_quality_summary(raw: DataFrame) -> DataFrame:
    """Per load: rows, NULLs per column, Quantity <= 0, texts matching no
    layout, and repeated ids (rows minus distinct ids within the load)."""
    c = F.col
    per_id = raw.groupBy("ingestion_timestamp", "Transaction_ID").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(c("Customer_ID").isNull()).alias("null_customer"),
        count_if(c("Product_ID").isNull()).alias("null_product"),
        count_if(c("Timestamp").isNull()).alias("null_timestamp"),
        count_if(c("Quantity").isNull()).alias("null_quantity"),
        count_if(c("Price").isNull()).alias("null_price"),
        count_if(c("Customer_Location").isNull()).alias("null_location"),
        count_if(c("Quantity") <= 0).alias("bad_quantity"),
        count_if(c("Timestamp").isNotNull() & parse_timestamp("Timestamp").isNull()).alias("unparsed_timestamp"),
    )
    names = ["rows", "null_customer", "null_product", "null_timestamp", "null_quantity", "null_price",
             "null_location", "bad_quantity", "unparsed_timestamp"]
    return per_id.groupBy("ingestion_timestamp").agg(
        *[F.sum(n).cast("long").alias(n) for n in names],
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated"),
    )


def duplicate_transaction_audit(raw: DataFrame) -> DataFrame:
    """Ids with more than one row: copies, distinct loads, first and last load,
    and whether two copies differ in a non-load column (NULL equal to NULL).
    A column differs exactly when its min and max differ, or when it is NULL
    in some but not all copies."""
    c = F.col
    per_load = raw.groupBy("Transaction_ID", "ingestion_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(x).alias(f"min_{x}") for x in RAW_VALUE_COLUMNS],
        *[F.max(x).alias(f"max_{x}") for x in RAW_VALUE_COLUMNS],
        *[F.count(x).alias(f"cnt_{x}") for x in RAW_VALUE_COLUMNS],
    )
    per_id = per_load.groupBy("Transaction_ID").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.min("ingestion_timestamp").alias("first_load"),
        F.max("ingestion_timestamp").alias("last_load"),
        *[F.min(f"min_{x}").alias(f"min_{x}") for x in RAW_VALUE_COLUMNS],
        *[F.max(f"max_{x}").alias(f"max_{x}") for x in RAW_VALUE_COLUMNS],
        *[F.sum(f"cnt_{x}").alias(f"cnt_{x}") for x in RAW_VALUE_COLUMNS],
    ).where(c("copies") > 1)
    diff = None
    for x in RAW_VALUE_COLUMNS:
        d = (~c(f"min_{x}").eqNullSafe(c(f"max_{x}"))) | ((c(f"cnt_{x}") > 0) & (c(f"cnt_{x}") < c("copies")))
        diff = d if diff is None else (diff | d)
    return per_id.select("Transaction_ID", "copies", "loads", "first_load", "last_load", diff.alias("differs"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per load: rows, unparsed times, rows more than 24 hours older than the
    load, rows stamped after the load, and the largest whole-day lag."""
    c = F.col
    t = parse_timestamp("Timestamp")
    lag_s = F.unix_micros(c("ingestion_timestamp")) - F.unix_micros(c("__t"))
    return (
        raw.select("ingestion_timestamp", t.alias("__t"))
        .groupBy("ingestion_timestamp")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            count_if(c("__t").isNull()).alias("unparsed"),
            count_if(lag_s > F.lit(86_400_000_000)).alias("late"),
            count_if(c("__t") > c("ingestion_timestamp")).alias("future"),
            F.max(F.when(c("__t") <= c("ingestion_timestamp"), F.floor(lag_s / F.lit(86_400_000_000)))).cast("int").alias("max_lag_days"),
        )
    )


def timestamp_layout_profile(raw: DataFrame) -> DataFrame:
    """Rows per (load month, matched layout); NULL layout for unparseable texts."""
    return raw.groupBy(
        F.trunc(F.to_date("ingestion_timestamp"), "month").alias("load_month"),
        matched_layout("Timestamp").alias("layout"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def reject_reasons(raw: DataFrame) -> DataFrame:
    """One row per raw row and rejection reason: bad_quantity (NULL or <= 0)
    and bad_timestamp (NULL or no layout matches). A row with both gives two."""
    c = F.col
    reasons = F.array(
        F.when(c("Quantity").isNull() | (c("Quantity") <= 0), F.lit("bad_quantity")),
        F.when(parse_timestamp("Timestamp").isNull(), F.lit("bad_timestamp")),
    )
    return raw.select(
        "Transaction_ID", "ingestion_timestamp", c("Timestamp").alias("Timestamp_text"), "Quantity",
        F.explode(F.array_compact(reasons)).alias("reason"),
    )


def update_feed_validation(updates: DataFrame, dim: DataFrame) -> DataFrame:
    """Classify each distinct change record by what the type-2 merge does with
    it (first rule that applies): null_key, superseded, conflict, stale,
    new_key, null_location, change, no_change."""
    c = F.col
    rec = updates.groupBy("Customer_ID", "Customer_Location", "update_ts").agg(
        F.count(F.lit(1)).cast("long").alias("copies")
    )
    keyed = rec.where(c("Customer_ID").isNotNull())
    newest = keyed.groupBy(c("Customer_ID").alias("__k1")).agg(F.max("update_ts").alias("__newest"))
    same_instant = keyed.groupBy(c("Customer_ID").alias("__k2"), c("update_ts").alias("__t2")).agg(
        F.count(F.lit(1)).alias("__locs")
    )
    cur = current_rows(dim).select(c("Customer_ID").alias("__k3"), c("Customer_Location").alias("__cur_loc"), "valid_from")
    cur_stats = cur.groupBy("__k3").agg(F.max("valid_from").alias("__cur_from"))
    # Does some current row hold a different non-NULL location than the record?
    changes = (
        keyed.select("Customer_ID", "Customer_Location", "update_ts")
        .join(cur, c("Customer_ID") == c("__k3"))
        .select(
            c("Customer_ID").alias("__k4"), c("Customer_Location").alias("__l4"), c("update_ts").alias("__t4"),
            (c("__cur_loc").isNotNull() & (c("__cur_loc") != c("Customer_Location"))).alias("__d"),
        )
        .groupBy("__k4", "__l4", "__t4")
        .agg(F.max("__d").alias("__differs"))
    )
    j = (
        rec.join(newest, c("Customer_ID") == c("__k1"), "left")
        .join(same_instant, (c("Customer_ID") == c("__k2")) & (c("update_ts") == c("__t2")), "left")
        .join(cur_stats, c("Customer_ID") == c("__k3"), "left")
        .join(
            changes,
            (c("Customer_ID") == c("__k4")) & c("Customer_Location").eqNullSafe(c("__l4")) & (c("update_ts") == c("__t4")),
            "left",
        )
    )
    status = (
        F.when(c("Customer_ID").isNull(), "null_key")
        .when(c("__newest") > c("update_ts"), "superseded")
        .when(c("__locs") > 1, "conflict")
        .when(c("__cur_from").isNotNull() & (c("update_ts") <= c("__cur_from")), "stale")
        .when(c("__cur_from").isNull(), "new_key")
        .when(c("Customer_Location").isNull(), "null_location")
        .when(F.coalesce(c("__differs"), F.lit(False)), "change")
        .otherwise("no_change")
    )
    return j.select("Customer_ID", "Customer_Location", "update_ts", "copies", status.alias("status"))
