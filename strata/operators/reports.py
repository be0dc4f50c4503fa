"""Gold-layer reports over the cleaned transactions, the daily fact, the
calendar and the customer history.

Each is a declarative DataFrame plan: aggregations pre-aggregate per task
before shuffling, distinct counts are two-level aggregates (group by the
distinct column first), and the small sides of joins (calendar, product list,
per-key tables) are left to Spark's size-checked broadcast choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.locations import fold
from strata.operators.joins import interval_join
from strata.operators.scd import current_rows
from strata.operators.star import from_cents, revenue_cents


def distinct_count_by(df: DataFrame, keys: list[str], distinct_col: str, aggs: dict[str, Column], out: str) -> DataFrame:
    """Aggregates per ``keys`` plus the number of distinct non-NULL values of
    ``distinct_col``, as two hash aggregates (no Expand, no per-group sets).

    ``aggs`` maps output names to expressions that are re-aggregable as sums
    (counts and sums); the first level computes them per (keys, value)."""
    lvl1 = df.groupBy(*keys, distinct_col).agg(*[e.alias(n) for n, e in aggs.items()])
    lvl2 = [F.sum(n).alias(n) for n in aggs] + [F.count(distinct_col).cast("long").alias(out)]
    return lvl1.groupBy(*keys).agg(*lvl2)


def fact_revenue_cents() -> Column:
    return F.sum(F.round(F.col("Total_Revenue") * 100).cast("long"))


def customer_lifetime_totals(silver: DataFrame) -> DataFrame:
    lvl1 = silver.groupBy("Customer_ID", "Product_ID").agg(
        F.min("Timestamp").alias("first_ts"),
        F.max("Timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("Quantity").cast("long")).alias("quantity"),
        F.sum(revenue_cents()).alias("rev_cents"),
    )
    return lvl1.groupBy("Customer_ID").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("quantity").cast("long").alias("quantity"),
        from_cents(F.sum("rev_cents")).alias("revenue"),
        F.count("Product_ID").cast("long").alias("products"),
    )


def unknown_product_report(silver: DataFrame, products: DataFrame) -> DataFrame:
    known = products.select(F.col("Product_ID").alias("__pid")).distinct()
    unknown = silver.join(known, silver["Product_ID"] == known["__pid"], "left_anti")
    return unknown.groupBy("Product_ID").agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.sum(F.col("Quantity").cast("long")).alias("quantity"),
        F.min("Timestamp").alias("first_ts"),
        F.max("Timestamp").alias("last_ts"),
    )


def product_price_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    priced = silver.where(F.col("Product_ID").isNotNull() & F.col("Price").isNotNull())
    q = F.percentile_approx("Price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("__q")).select(
        "Product_ID",
        F.col("priced_rows").cast("long"),
        F.col("__q")[0].alias("p25"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p75"),
    )


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def sales_rollup_location_month(silver: DataFrame) -> DataFrame:
    """Per (location, month), per location and grand total. ``rollup`` keeps
    NULL locations and months apart from subtotal rows: the level counts the
    rolled-up columns (0 detail, 1 location subtotal, 2 grand total)."""
    base = silver.select("Customer_Location", month_start(F.col("Timestamp")).alias("month"), "Quantity", "Price")
    agg = base.rollup("Customer_Location", "month").agg(
        (F.grouping("Customer_Location") + F.grouping("month")).alias("level"),
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.sum(F.col("Quantity").cast("long")).alias("quantity"),
        from_cents(F.sum(revenue_cents())).alias("revenue"),
    )
    return agg.select(F.col("level").cast("int"), "Customer_Location", "month", "sales", "quantity", "revenue")


def versions_at_sale(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Silver rows with a time and a key, each paired with every version of
    its customer valid at the sale (a bucketed interval join, so a hot
    customer's sales only meet the versions of their own week)."""
    s = silver.where(F.col("Timestamp").isNotNull() & F.col("Customer_ID").isNotNull())
    d = dim.select(
        F.col("Customer_ID").alias("__k"), F.col("Customer_Location").alias("dim_location"), "valid_from", "valid_to"
    )
    return interval_join(s, d, "Customer_ID", "Timestamp", "__k")


def sale_location_mismatch(silver: DataFrame, dim: DataFrame) -> DataFrame:
    pairs = versions_at_sale(silver, dim)
    return pairs.where(
        F.col("Customer_Location").isNotNull()
        & F.col("dim_location").isNotNull()
        & (fold("Customer_Location") != fold("dim_location"))
    ).select(
        "Transaction_ID", "Customer_ID", "Timestamp", F.col("Customer_Location").alias("sale_location"), "dim_location"
    )


def sales_by_location_as_of(silver: DataFrame, dim: DataFrame) -> DataFrame:
    s = silver.where(F.col("Timestamp").isNotNull())
    d = dim.select(
        F.col("Customer_ID").alias("__k"), F.col("Customer_Location").alias("__loc"), "valid_from", "valid_to"
    )
    pairs = interval_join(s, d, "Customer_ID", "Timestamp", "__k", how="left")
    return pairs.groupBy(F.col("__loc").alias("Customer_Location"), month_start(F.col("Timestamp")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.sum(F.col("Quantity").cast("long")).alias("quantity"),
        from_cents(F.sum(revenue_cents())).alias("revenue"),
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    cats = products.select(F.col("Product_ID").alias("__pid"), "category")
    j = fact.join(cats, fact["Product_ID"] == cats["__pid"], "left")
    return distinct_count_by(
        j, ["category"], "Product_ID",
        {"quantity": F.sum("Total_Quantity"), "__rev": fact_revenue_cents()},
        "products",
    ).select("category", F.col("quantity").cast("long"), from_cents(F.col("__rev")).alias("revenue"), "products")


def revenue_by_current_location(fact: DataFrame, dim: DataFrame) -> DataFrame:
    cur = current_rows(dim).select(F.col("Customer_ID").alias("__k"), "Customer_Location")
    j = fact.join(cur, fact["Customer_ID"] == cur["__k"], "left")
    return distinct_count_by(
        j, ["Customer_Location"], "Customer_ID",
        {"quantity": F.sum("Total_Quantity"), "__rev": fact_revenue_cents()},
        "customers",
    ).select("Customer_Location", F.col("quantity").cast("long"), from_cents(F.col("__rev")).alias("revenue"), "customers")


def monthly_product_revenue(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("Sales_Date").isNotNull()).select(
        F.year("Sales_Date").alias("year"), F.month("Sales_Date").alias("month"), "Product_ID", "Customer_ID",
        "Total_Quantity", "Total_Revenue",
    )
    return distinct_count_by(
        dated, ["year", "month", "Product_ID"], "Customer_ID",
        {"quantity": F.sum("Total_Quantity"), "__rev": fact_revenue_cents()},
        "customers",
    ).select(
        "year", "month", "Product_ID", F.col("quantity").cast("long"), from_cents(F.col("__rev")).alias("revenue"),
        "customers",
    )


def top_products_per_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """Top-k products by revenue per month, ties at the cut kept (rank <= k).
    Spark plans a WindowGroupLimit that drops rows beyond rank k in every task
    before the shuffle; a month holds one row per product, so groups stay
    bounded by the product count."""
    rows = monthly.where(F.col("Product_ID").isNotNull() & F.col("revenue").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc())
    return (
        rows.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("year", "month", "Product_ID", "revenue", F.col("rank").cast("int"))
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("Sales_Date").isNotNull()).groupBy("Sales_Date").agg(
        F.sum("Total_Quantity").alias("__q"), fact_revenue_cents().alias("__rc")
    )


def daily_revenue_gap_filled(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    d = daily_totals(fact)
    j = calendar.select("Date", "Is_Weekend").join(d, calendar["Date"] == d["Sales_Date"], "left")
    return j.select(
        "Date",
        "Is_Weekend",
        F.coalesce(F.col("__q"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(from_cents(F.col("__rc")), F.lit(0.0)).alias("revenue"),
    )


def weekend_weekday_revenue(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    days = daily_revenue_gap_filled(fact, calendar)
    return days.groupBy("Is_Weekend").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.sum("quantity").cast("long").alias("quantity"),
        from_cents(F.sum(F.round(F.col("revenue") * 100).cast("long"))).alias("revenue"),
    ).select("Is_Weekend", "days", "quantity", "revenue", (F.col("revenue") / F.col("days")).alias("revenue_per_day"))


def daily_active_customers_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per day: a fixed-size sketch per task,
    merged after the shuffle, so a busy day costs no more memory than a quiet
    one."""
    return fact.where(F.col("Sales_Date").isNotNull()).groupBy("Sales_Date").agg(
        F.approx_count_distinct("Customer_ID", rsd).cast("long").alias("customers")
    )


def fact_silver_reconciliation(silver: DataFrame, fact: DataFrame) -> DataFrame:
    s = silver.groupBy(F.to_date("Timestamp").alias("Sales_Date")).agg(
        F.sum(F.col("Quantity").cast("long")).alias("silver_quantity"),
        F.sum(revenue_cents()).alias("__src"),
    )
    f = fact.groupBy("Sales_Date").agg(
        F.sum("Total_Quantity").cast("long").alias("fact_quantity"), fact_revenue_cents().alias("__frc")
    )
    j = s.join(f, s["Sales_Date"].eqNullSafe(f["Sales_Date"]), "full_outer")
    sr = from_cents(F.col("__src"))
    fr = from_cents(F.col("__frc"))
    rev_ok = (sr.isNull() & fr.isNull()) | (F.abs(sr - fr) <= F.lit(1e-9) * F.greatest(F.abs(sr), F.abs(fr)))
    ok = F.coalesce(F.col("silver_quantity") == F.col("fact_quantity"), F.lit(False)) & F.coalesce(rev_ok, F.lit(False))
    return j.select(
        F.coalesce(s["Sales_Date"], f["Sales_Date"]).alias("Sales_Date"),
        "silver_quantity",
        "fact_quantity",
        sr.alias("silver_revenue"),
        fr.alias("fact_revenue"),
        ok.alias("ok"),
    )


def fact_slice(fact: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Fact rows with lo <= Sales_Date <= hi; on the date-partitioned table the
    filter becomes a partition filter, so other dates' files are not listed."""
    lo_d = F.lit(str(lo)).cast("date")
    hi_d = F.lit(str(hi)).cast("date")
    return fact.where((F.col("Sales_Date") >= lo_d) & (F.col("Sales_Date") <= hi_d))


def customer_product_rows(fact: DataFrame, customer: int, product: int) -> DataFrame:
    """Point lookup; the predicates reach the Parquet scan, where min/max
    statistics of the clustered files let most row groups be skipped."""
    return fact.where((F.col("Customer_ID") == F.lit(customer)) & (F.col("Product_ID") == F.lit(product)))


def sales_with_customer_version(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Point-in-time star join: each dated sale with the customer version valid
    at the sale (every such version in dirty history; none kept as NULL)."""
    s = silver.where(F.col("Timestamp").isNotNull()).select(
        "Transaction_ID", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price"
    )
    d = dim.select(
        F.col("Customer_ID").alias("__k"),
        F.col("Customer_Location").alias("version_location"),
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("__to"),
    )
    pairs = interval_join(s, d, "Customer_ID", "Timestamp", "__k", "version_valid_from", "__to", how="left")
    return pairs.select(
        "Transaction_ID", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price", "version_location",
        "version_valid_from",
    )


#: Products of a basket that one task pairs with the rest of it.
BASKET_BLOCK = 200


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products in the same baskets (one customer, one day), and their lift over chance.

    A basket's products are dealt to blocks, and each block is paired with the whole basket by a join
    of its own, so the pairs of a huge basket are made by many tasks. They are counted before
    they are shuffled; there are at most as many counts as pairs of products."""
    keys = ["Sales_Date", "Customer_ID"]
    items = fact.dropna(subset=[*keys, "Product_ID"]).select(*keys, "Product_ID").distinct()
    totals = items.groupBy(*keys).agg(F.count("*").alias("items"))
    sized = items.join(totals, keys).withColumn("blocks", F.ceil(F.col("items") / BASKET_BLOCK).cast("int"))
    left = sized.select(*keys, F.col("Product_ID").alias("product_a"), F.pmod(F.xxhash64("Product_ID"), "blocks").cast("int").alias("block"))
    right = sized.where("items > 1").select(*keys, F.col("Product_ID").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = left.join(right, [*keys, "block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both"))
    single = items.groupBy("Product_ID").agg(F.count("*").alias("baskets"))
    for side in "ab":
        pairs = pairs.join(single.select(F.col("Product_ID").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    everything = totals.agg(F.count("*").alias("every"))
    lift = (F.col("baskets_both") * F.col("every")).cast("double") / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.join(F.broadcast(everything)).select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def period_to_date(fact: DataFrame) -> DataFrame:
    """Revenue per product and sales day, and over calendar periods that end with the day or before its month.

    The frames range over calendar days and months, so days without sales take up their place. A
    window holds one row per day of a product."""
    days = fact.where(F.col("Sales_Date").isNotNull()).groupBy("Sales_Date", "Product_ID").agg(F.coalesce(fact_revenue_cents(), F.lit(0)).alias("cents"))
    day = F.col("Sales_Date")
    days = days.withColumns({"day": F.unix_date(day), "year": F.year(day), "month": F.year(day) * 12 + F.month(day)})

    def total(frame: Window) -> Column:
        return from_cents(F.coalesce(F.sum("cents").over(frame), F.lit(0)))

    by_day = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "Sales_Date", "Product_ID", from_cents(F.col("cents")).alias("revenue"),
        total(by_day.partitionBy("Product_ID", "month")).alias("month_to_date"),
        total(by_day.partitionBy("Product_ID", "year")).alias("year_to_date"),
        total(Window.partitionBy("Product_ID").orderBy("day").rangeBetween(-27, 0)).alias("trailing_28_days"),
        total(Window.partitionBy("Product_ID").orderBy("month").rangeBetween(-1, -1)).alias("previous_month"),
    )
