"""Learned price imputation: an additive model of log unit price.

    log(price) ~ base(product) + b_product + b_location + b_customer + b_month + b_weekday

``base`` is the log of the product's median price over the training rows,
else the log list price from the product list, else the overall mean. The effects are fitted on priced rows by
backfitting: each round recomputes one effect table as the shrunken mean
residual per level, sum(residual) / (rows + shrinkage), so rare levels stay
near zero. Every step is a grouped aggregate with partial aggregation per task
and a join against a one-row-per-level table, so training is distributed and a
hot customer or product is pre-aggregated before the shuffle. Prediction is
the same joins; missing prices get exp(prediction) rounded to cents. In these
joins a frequent level's rows stay spread over the tasks (see ``join_levels``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.locations import canonical_location

FACTORS = ("Product_ID", "__loc", "Customer_ID", "__month", "__dow")

#: Levels of a factor, those with the most rows first, that are sent to every task.
SENT_LEVELS = 10_000


def join_levels(df: DataFrame, table: DataFrame, factor: str, value: str) -> DataFrame:
    """``df`` with the ``value`` that ``table`` has for each row's level of ``factor``, else NULL.

    ``table`` has one row per level, with its number of rows in ``__rows``, and is cheap to read. A
    small one is broadcast. Of a large one the most frequent levels are, and only rows of other levels
    are looked up by a shuffle: the rest gets keys that spread it, so that no task has to take all
    rows of one customer, or all rows without one."""
    if table.count() <= SENT_LEVELS:
        return df.join(F.broadcast(table.select(factor, value)), factor, "left")
    often = table.orderBy(F.desc("__rows")).limit(SENT_LEVELS).select(factor, F.col(value).alias("__often"))
    rows = df.join(F.broadcast(often), factor, "left")
    rare = F.col("__often").isNull() & F.col(factor).isNotNull()
    spread = F.concat(F.lit("row "), F.xxhash64(*df.columns).cast("string"))
    level = F.concat(F.lit("level "), F.col(factor).cast("string"))
    rows = rows.withColumn("__key", F.when(rare, level).otherwise(spread))
    found = rows.join(table.select(level.alias("__key"), value), "__key", "left")
    return found.withColumn(value, F.coalesce("__often", value)).drop("__key", "__often")


def with_factors(df: DataFrame) -> DataFrame:
    t = F.coalesce(F.col("__ts"), F.col("ingestion_timestamp"))
    return df.withColumns(
        {
            "__loc": canonical_location("Customer_Location"),
            "__month": F.month(t),
            "__dow": F.dayofweek(t),
        }
    )


def _base(df: DataFrame, products: DataFrame, medians: DataFrame, mean: Column) -> DataFrame:
    lp = products.select(F.col("Product_ID").alias("__pid"), F.log(F.col("list_price")).alias("__lp")).where(
        F.col("__lp").isNotNull()
    )
    j = df.join(lp, df["Product_ID"] == lp["__pid"], "left").drop("__pid")
    return join_levels(j, medians, "Product_ID", "__lm").withColumn("__base", F.coalesce(F.col("__lm"), F.col("__lp"), mean)).drop("__lp", "__lm")


def fit(
    priced: DataFrame,
    products: DataFrame,
    rounds: int = 1,
    shrinkage: float = 5.0,
    factors: Sequence[str] = FACTORS,
) -> dict:
    """Fit effect tables on rows with a positive price. Returns the model:
    the global offset and one (level, effect, number of rows) DataFrame per factor."""
    rows = with_factors(priced.where(F.col("Price") > 0)).withColumn("__y", F.log("Price"))
    mean = rows.agg(F.avg("__y")).first()[0]
    medians = (
        rows.where(F.col("Product_ID").isNotNull())
        .groupBy("Product_ID")
        .agg(F.log(F.percentile_approx("Price", 0.5, 10000)).alias("__lm"), F.count(F.lit(1)).alias("__rows"))
        .checkpoint()
    )
    # Materialize the training frame once (only the model's columns), so the
    # backfitting rounds scan it instead of recomputing parse, joins and texts.
    rows = _base(rows, products, medians, F.lit(mean)).select(*factors, "__y", "__base").checkpoint()
    offset = rows.agg(F.avg(F.col("__y") - F.col("__base"))).first()[0] or 0.0
    effects: dict[str, DataFrame] = {}

    def effect(f: str) -> Column:
        return F.coalesce(F.col(f"__e_{f}"), F.lit(0.0)) if f in effects else F.lit(0.0)

    def attach(df: DataFrame, skip: str | None = None) -> DataFrame:
        for f, table in effects.items():
            if f != skip:
                df = join_levels(df, table, f, f"__e_{f}")
        return df

    for _ in range(rounds):
        for f in factors:
            others = [g for g in effects if g != f]
            d = attach(rows.select(f, "__y", "__base", *[g for g in factors if g != f]), skip=f)
            resid = F.col("__y") - F.col("__base") - F.lit(offset)
            for g in others:
                resid = resid - effect(g)
            table = (
                d.groupBy(f)
                .agg((F.sum(resid) / (F.count(F.lit(1)) + F.lit(shrinkage))).alias(f"__e_{f}"), F.count(F.lit(1)).alias("__rows"))
                .where(F.col(f).isNotNull())
            )
            # Cut lineage: each table is small (one row per level) and reused.
            effects[f] = table.checkpoint()
    return {"offset": offset, "mean": mean, "medians": medians, "effects": effects}


def predict(df: DataFrame, products: DataFrame, model: dict) -> DataFrame:
    """Add ``__pred``: the model's price in whole cents for every row."""
    rows = _base(with_factors(df), products, model["medians"], F.lit(model["mean"]))
    pred = F.col("__base") + F.lit(model["offset"])
    for f, table in model["effects"].items():
        rows = join_levels(rows, table, f, f"__e_{f}")
        pred = pred + F.coalesce(F.col(f"__e_{f}"), F.lit(0.0))
    return rows.withColumn("__pred", F.round(F.exp(pred), 2)).drop(
        "__base", "__loc", "__month", "__dow", *[f"__e_{f}" for f in model["effects"]]
    )


def impute_with_model(df: DataFrame, products: DataFrame, model: dict, time_col: str = "__ts") -> DataFrame:
    """Fill NULL prices with the model's prediction; other prices unchanged."""
    out = predict(df, products, model)
    return out.withColumn("imputed", F.col("Price").isNull()).withColumn(
        "Price", F.coalesce(F.col("Price"), F.col("__pred"))
    ).drop("__pred")
