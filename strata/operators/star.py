"""Star-schema operators: the daily sales fact, its date bounds and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = ["Sales_Date", "Customer_ID", "Product_ID", "Total_Quantity", "Total_Revenue"]

CALENDAR_COLUMNS = [
    "Date", "DateKey", "Year", "Month", "Month_Name", "Quarter", "Day", "DayOfWeek", "Day_Name", "Is_Weekend",
]


def cents(price: Column | str) -> Column:
    """A price in whole cents as a long, so sums are exact and order-independent."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(p * F.lit(100)).cast("long")


def revenue_cents(quantity: str = "Quantity", price: str = "Price") -> Column:
    """Quantity x price in cents; NULL when the price is NULL."""
    return F.col(quantity).cast("long") * cents(price)


def from_cents(total: Column) -> Column:
    return (total / F.lit(100)).cast("double")


def daily_fact(
    df: DataFrame,
    time_col: str = "Timestamp",
    keys: Sequence[str] = ("Customer_ID", "Product_ID"),
    quantity: str = "Quantity",
    price: str = "Price",
) -> DataFrame:
    """Total quantity and revenue per (UTC date, *keys); NULL is its own group.

    Revenue sums quantity x price over priced rows only (NULL if a group has
    none). It is summed in whole cents as a long: exact, order-independent and
    a plain hash aggregate with map-side partial sums, so a hot customer is
    pre-aggregated in every task before the shuffle.
    """
    keys = list(keys)
    return (
        df.groupBy(F.to_date(F.col(time_col)).alias("Sales_Date"), *keys)
        .agg(
            F.sum(F.col(quantity).cast("long")).alias("Total_Quantity"),
            from_cents(F.sum(revenue_cents(quantity, price))).alias("Total_Revenue"),
        )
        .select("Sales_Date", *keys, "Total_Quantity", "Total_Revenue")
    )


def date_bounds(df: DataFrame, col: str = "Sales_Date") -> DataFrame:
    """One row: earliest and latest non-NULL date (both NULL when none).
    A global aggregate with partial results per task; nothing goes through
    the Python driver."""
    return df.agg(F.min(col).alias("min_date"), F.max(col).alias("max_date"))


def calendar_columns(date: Column) -> list[Column]:
    dow = F.dayofweek(date)
    return [
        date.alias("Date"),
        (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int").alias("DateKey"),
        F.year(date).alias("Year"),
        F.month(date).alias("Month"),
        F.date_format(date, "MMMM").alias("Month_Name"),
        F.quarter(date).alias("Quarter"),
        F.dayofmonth(date).alias("Day"),
        dow.alias("DayOfWeek"),
        F.date_format(date, "EEEE").alias("Day_Name"),
        dow.isin(1, 7).alias("Is_Weekend"),
    ]


def date_dimension(df: DataFrame, date_col: str = "Sales_Date") -> DataFrame:
    """Gap-free calendar from the earliest to the latest date of ``df``.

    The bounds stay in the plan: the one-row aggregate is exploded into one row
    per day (the calendar grows with the time span, not with the data), so an
    empty or all-NULL input gives an empty calendar.
    """
    bounds = date_bounds(df, date_col).where(F.col("min_date").isNotNull())
    days = bounds.select(F.explode(F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))
