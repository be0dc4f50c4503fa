"""Test-data operators: a distributed transaction generator and seeded
defect injectors that work on any table.

Every draw comes from ``strata.functions.draws.uniform`` (a hash of seed,
purpose and row key), so the output is the same at any partitioning and any
cluster size, unlike ``rand(seed)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.draws import uniform
from strata.functions.locations import CANONICAL_LOCATIONS
from strata.functions.timestamps import FEED_LAYOUTS, render_layout

#: Layout shares of the feed: the chained 1/4, 1/2, 3/4 draws give
#: 25%, 37.5%, 28.125% and 9.375% for layouts 0 to 3.
LAYOUT_SHARES: tuple[float, ...] = (0.25, 0.375, 0.28125, 0.09375)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_copy_number(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``__copy``, which numbers rows with the same key, so that repeated rows are drawn independently."""
    order = Window.partitionBy(*key).orderBy(F.xxhash64(*df.columns))
    return df.withColumn("__copy", F.row_number().over(order))


def pick_layout(seed: int, key: Sequence[str], shares: Sequence[float] = LAYOUT_SHARES) -> Column:
    """Layout index drawn with the given shares (one uniform draw per row)."""
    u = uniform(seed, "layout", *key)
    expr = None
    acc = 0.0
    for i, s in enumerate(shares[:-1]):
        acc += s
        expr = F.when(u < F.lit(acc), F.lit(i)) if expr is None else expr.when(u < F.lit(acc), F.lit(i))
    return expr.otherwise(F.lit(len(shares) - 1))


def mix_formats(
    df: DataFrame,
    col: str,
    key: str | Sequence[str],
    seed: int = 42,
    shares: Sequence[float] = LAYOUT_SHARES,
    out: str = "Timestamp_text",
    layout_col: str = "layout",
) -> DataFrame:
    """Render a timestamp column as text in a seeded mix of the feed layouts."""
    layout = pick_layout(seed, [*_keys(key), "__copy"], shares)
    return with_copy_number(df, _keys(key)).withColumn(layout_col, layout).withColumn(
        out, F.when(F.col(col).isNotNull(), render_layout(col, F.col(layout_col), FEED_LAYOUTS))
    ).drop("__copy")


def inject_negatives(df: DataFrame, col: str, key: str | Sequence[str], rate: float = 0.05, seed: int = 42, out: str | None = None) -> DataFrame:
    """Negate a seeded share of a column's values."""
    u = uniform(seed, "negate", *_keys(key), "__copy")
    return with_copy_number(df, _keys(key)).withColumn(out or col, F.when(u < F.lit(rate), -F.col(col)).otherwise(F.col(col))).drop("__copy")


def inject_nulls(df: DataFrame, col: str, key: str | Sequence[str], rate: float = 0.05, seed: int = 42, out: str | None = None) -> DataFrame:
    """Blank a seeded share of a column's values."""
    u = uniform(seed, "blank", *_keys(key), "__copy")
    return with_copy_number(df, _keys(key)).withColumn(out or col, F.when(u >= F.lit(rate), F.col(col))).drop("__copy")


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement. With ``key`` a row is kept when
    the hash draw of its key is below ``fraction`` (the same rows at any
    partitioning); without it Spark's sampler is used (same rows for the same
    seed, input and partitioning)."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return with_copy_number(df, key).where(uniform(seed, "sample", *key, "__copy") < F.lit(fraction)).drop("__copy")


def generate_transactions(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    at: dt.datetime | None = None,
    customers: int = 500,
    products: int = 100,
    days: int = 365,
    locations: Sequence[str] = CANONICAL_LOCATIONS,
    negative_rate: float = 0.05,
    null_price_rate: float = 0.05,
) -> DataFrame:
    """A raw transaction batch of any size from ``spark.range``: unique ids,
    uniform customers, products, times over ``days`` before ``at``, quantities
    1-5, whole-cent prices 5.00-500.00 and locations, then the feed's defects
    (mixed time layouts, negative quantities, NULL prices)."""
    at = at or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    end = int(at.timestamp())
    locs = F.array(*[F.lit(x) for x in locations])

    def u(p):
        return uniform(seed, p, "row_id")

    base = spark.range(rows).withColumnRenamed("id", "row_id")
    df = base.select(
        "row_id",
        F.concat(F.lit("T"), F.lpad(F.col("row_id").cast("string"), 12, "0")).alias("Transaction_ID"),
        (F.floor(u("customer") * customers) + 1).cast("long").alias("Customer_ID"),
        (F.floor(u("product") * products) + 1).cast("long").alias("Product_ID"),
        F.timestamp_seconds(F.lit(end) - F.floor(u("time") * days * 86400).cast("long")).alias("__ts"),
        (F.floor(u("quantity") * 5) + 1).cast("int").alias("Quantity"),
        ((F.floor(u("price") * 49501) + 500) / 100.0).alias("Price"),
        F.element_at(locs, (F.floor(u("location") * len(locations)) + 1).cast("int")).alias("Customer_Location"),
    )
    df = mix_formats(df, "__ts", "row_id", seed, out="Timestamp")
    df = inject_negatives(df, "Quantity", "row_id", negative_rate, seed)
    df = inject_nulls(df, "Price", "row_id", null_price_rate, seed)
    return df.select("Transaction_ID", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price", "Customer_Location")
