"""Cleansing operators: time parsing, validity filter, median
imputation, de-duplication and latest-row-per-key.

All are DataFrame -> DataFrame functions built from Spark built-ins, so they
stay inside whole-stage code generation and push filters and column pruning
down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timestamps import FEED_LAYOUTS, matched_layout, parse_timestamp

#: percentile_approx accuracy: rank error at most 1/accuracy of the group size.
MEDIAN_ACCURACY = 10000


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def parse_timestamps(df: DataFrame, col: str = "Timestamp", layouts: Sequence[str] = FEED_LAYOUTS) -> DataFrame:
    """Replace a text column by its parsed timestamp (first matching layout)."""
    return df.withColumn(col, parse_timestamp(col, layouts))


def keep_positive(df: DataFrame, col: str = "Quantity") -> DataFrame:
    """Keep rows whose column is > 0; NULL, zero and negative rows are dropped."""
    return df.where(F.col(col) > 0)


def group_median(
    df: DataFrame,
    keys: str | Sequence[str],
    col: str,
    accuracy: int = MEDIAN_ACCURACY,
    out: str = "median_price",
    count_col: str | None = None,
) -> DataFrame:
    """Approximate lower median of ``col`` per key, ignoring NULL.

    ``percentile_approx`` returns an observed value (10, 20, 30, 40 gives 20)
    and is a mergeable sketch: each task pre-aggregates before the shuffle, so
    one product holding a third of the rows is not a hot task.
    """
    aggs = [F.percentile_approx(col, 0.5, accuracy).alias(out)]
    if count_col:
        aggs.insert(0, F.count(col).alias(count_col))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def impute_median(
    df: DataFrame,
    col: str = "Price",
    by: str | Sequence[str] = "Product_ID",
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Fill NULLs of ``col`` with the median of its group, computed over ``df``
    itself (repeats included). A NULL key never matches, so its value stays NULL.

    The medians pass through a shuffle of their own, so that Spark knows their real
    size before it joins them: it broadcasts them if they are small, and can split
    the rows of a frequent key over several tasks if not. Estimates are far too
    high for a table of medians, and would bring each key's rows into one task.
    """
    keys = _cols(by)
    medians = group_median(df, keys, col, accuracy, out="__median").hint("rebalance")
    return (
        df.join(medians, on=keys, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col("__median")))
        .drop("__median")
    )


def latest_first(order_by: Sequence[str | Column]) -> list[Column]:
    """Descending order with NULLs last, for 'newest row wins' rules."""
    out = []
    for c in order_by:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last())
    return out


def top_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order``. The rank filter sits next to the
    window, so Spark plans a WindowGroupLimit that keeps one row per key in each
    task before the shuffle."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def deduplicate(
    df: DataFrame,
    keys: str | Sequence[str] = "Transaction_ID",
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """One row per key. With ``order_by`` the newest row wins (descending, NULLs
    last), the remaining columns breaking ties so the choice is deterministic;
    without it Spark keeps an arbitrary row."""
    keys = _cols(keys)
    if order_by is None:
        return df.dropDuplicates(keys)
    named = [c for c in order_by if isinstance(c, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    return top_per_key(df, keys, latest_first(list(order_by) + rest))


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    out_order: str | None = None,
) -> DataFrame:
    """Newest row per key as one aggregation: ``max`` of a struct that starts
    with the order columns (NULL sorts lowest, so NULL times lose to any real
    time). Each task pre-aggregates before the shuffle, so a hot key costs one
    row per task, not one task with all of its rows."""
    keys = _cols(keys)
    packed = F.struct(*[F.col(c) for c in list(order_by) + [c for c in value_cols if c not in order_by]])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__m"))
    sel = [F.col(k) for k in keys] + [F.col(f"__m.{c}").alias(c) for c in value_cols]
    if out_order:
        sel.append(F.col(f"__m.{order_by[0]}").alias(out_order))
    return agg.select(*sel)
