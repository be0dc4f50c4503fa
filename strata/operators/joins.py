"""Interval (point-in-range) join of timed rows to versioned rows.

Spark has no native range join: an equi-join on the key alone, followed by the
range filter, pairs every row of a key with every version of that key, which
for a hot customer (a large share of all sales, with a long history) is a
quadratic amount of work in one place. Here both sides are given a time bucket:
a row falls in one bucket, and a version is replicated into every bucket its
interval touches, clamped to the rows' overall time range (one global
aggregate), so open-ended versions produce a bounded number of copies. The
join is then an equi-join on (key, bucket) plus the exact range condition, and
each row meets only the versions active in its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bucket width: one week, in microseconds.
BUCKET_MICROS = 7 * 24 * 3600 * 1_000_000


def bucket_of(ts: Column, width: int = BUCKET_MICROS) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")


def interval_join(
    rows: DataFrame,
    versions: DataFrame,
    row_key: str,
    row_time: str,
    version_key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "inner",
    width: int = BUCKET_MICROS,
) -> DataFrame:
    """Rows paired with each version of their key valid at the row's time
    (valid_from <= time < valid_to). ``how='left'`` keeps rows without a
    version once, with NULL version columns. Column names of the two sides must
    not clash (rename before calling)."""
    bounds = rows.agg(
        F.min(bucket_of(F.col(row_time), width)).alias("__lo"), F.max(bucket_of(F.col(row_time), width)).alias("__hi")
    )
    last = F.unix_micros(F.col(valid_to)) - F.lit(1)
    spread = (
        versions.where(F.col(valid_to) > F.col(valid_from))
        .crossJoin(F.broadcast(bounds))
        .withColumn("__first", F.greatest(bucket_of(F.col(valid_from), width), F.col("__lo")))
        .withColumn("__last", F.least(F.floor(last / F.lit(width)).cast("long"), F.col("__hi")))
        .where(F.col("__first") <= F.col("__last"))
        .withColumn("__vb", F.explode(F.sequence(F.col("__first"), F.col("__last"))))
        .drop("__lo", "__hi", "__first", "__last")
    )
    keyed = rows.withColumn("__rb", bucket_of(F.col(row_time), width))
    cond = (
        (keyed[row_key] == spread[version_key])
        & (keyed["__rb"] == spread["__vb"])
        & (spread[valid_from] <= keyed[row_time])
        & (keyed[row_time] < spread[valid_to])
    )
    return keyed.join(spread, cond, how).drop("__rb", "__vb")
