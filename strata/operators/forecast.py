"""Expected daily demand of products.

A forecast is the level of all sales, times the product's share of them, times the weekday's share.
The level follows the last weeks, since the whole shop has seasons: it is the mean of levels in which
days lose half their weight after one, two, four and eight weeks. One product sells too little to
show a season or a weekday of its own, so its share looks further back. How far is learned: of several
half-lives, that with the least squared error over the last weeks is taken, each stretch of them
forecast from the days before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Days after which a sale counts half: for the level of all sales, and to choose from for products' shares.
LEVEL_HALF_LIVES = (7, 14, 28, 56)
HALF_LIVES = (28, 112, 2000)
#: Stretches of ``HORIZON`` days at the end of the data on which half-lives are compared.
TRIALS = 3


def daily_demand(fact: DataFrame) -> DataFrame:
    """Quantity per product and day with sales; rows without a date or product are left out."""
    dated = fact.where(F.col("Sales_Date").isNotNull() & F.col("Product_ID").isNotNull())
    return dated.groupBy("Product_ID", F.col("Sales_Date").alias("Date")).agg(F.sum("Total_Quantity").alias("quantity"))


def expected_demand(daily: DataFrame, calendar: DataFrame, last: dt.date, half_lives: Sequence[int]) -> DataFrame:
    """``expected`` quantity per product, half-life and day of the ``HORIZON`` days after ``last``, learned from days up to it."""
    known = daily.where(F.col("Date") <= F.lit(last))
    age = F.datediff(F.lit(last), F.col("Date"))

    def aged(rows: DataFrame, half_lives: Sequence[int]) -> DataFrame:
        return rows.withColumn("half_life", F.explode(F.array(*map(F.lit, half_lives)))).withColumn("weight", F.pow(F.lit(0.5), age / F.col("half_life")))

    sold = aged(known, half_lives).groupBy("Product_ID", "half_life").agg(F.sum(F.col("quantity") * F.col("weight")).alias("sold"))
    products = sold.join(sold.groupBy("half_life").agg(F.sum("sold").alias("all_sold")), "half_life")
    totals = known.groupBy("Date").agg(F.sum("quantity").alias("quantity"))
    days = calendar.where(F.col("Date") <= F.lit(last)).select("Date", "DayOfWeek").join(totals, "Date", "left").fillna(0, ["quantity"])
    weekdays = days.groupBy("DayOfWeek").agg(F.avg("quantity").alias("mean")).join(days.agg(F.avg("quantity").alias("overall")))
    shares = weekdays.select("DayOfWeek", (F.col("mean") / F.col("overall")).alias("weekday_share")).where("weekday_share > 0")
    level = aged(days.join(shares, "DayOfWeek"), LEVEL_HALF_LIVES).groupBy("half_life").agg((F.sum(F.col("quantity") / F.col("weekday_share") * F.col("weight")) / F.sum("weight")).alias("level"))
    ahead = daily.sparkSession.range(1, HORIZON + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("Date"))
    # One row for each day ahead, so these are sent to every task.
    ahead = ahead.withColumn("DayOfWeek", F.dayofweek("Date")).join(shares, "DayOfWeek", "left").join(level.agg(F.avg("level").alias("level")))
    expected = F.col("sold") / F.col("all_sold") * F.col("level") * F.coalesce("weekday_share", F.lit(0.0))
    return products.join(F.broadcast(ahead)).select("Product_ID", "half_life", "Date", expected.alias("expected"))


def best_half_life(daily: DataFrame, calendar: DataFrame, last: dt.date) -> int:
    """The half-life with the least squared error over the last ``TRIALS`` stretches up to ``last``."""
    errors = None
    for trial in range(1, TRIALS + 1):
        tried = expected_demand(daily, calendar, last - dt.timedelta(days=HORIZON * trial), HALF_LIVES)
        errors = tried if errors is None else errors.unionByName(tried)
    missed = F.pow(F.coalesce("quantity", F.lit(0)) - F.col("expected"), F.lit(2))
    best = errors.join(daily, ["Product_ID", "Date"], "left").groupBy("half_life").agg(F.sum(missed).alias("error")).orderBy("error", "half_life").first()
    return best["half_life"] if best else HALF_LIVES[-1]


def forecast_demand(fact: DataFrame, calendar: DataFrame, last: dt.date | None = None) -> DataFrame:
    """``Date``, ``Product_ID`` and ``expected_quantity`` for the four weeks after ``last`` (the calendar's last day if not given).

    Every product ever sold has a row for each day; an empty fact gives none."""
    last = last or calendar.agg(F.max("Date")).first()[0] or dt.date(1970, 1, 1)
    daily = daily_demand(fact)
    half_life = best_half_life(daily, calendar, last)
    return expected_demand(daily, calendar, last, [half_life]).select("Date", "Product_ID", F.col("expected").alias("expected_quantity"))
