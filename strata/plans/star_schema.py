"""A star schema with single-column keys that stay the same from run to run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import interval_join
from strata.operators.star import from_cents, revenue_cents
from strata.plans.lakehouse import Lakehouse
from strata.session import fresh_folder
from strata.sources.tables import ParquetTable


def store_members(table: ParquetTable, members: DataFrame, identity: Sequence[str], key: str) -> DataFrame:
    """Store a dimension's members, each with a number in column ``key``, and return them.

    Members are known by the columns ``identity`` (NULL equals NULL), which must be unique. One that
    is stored already keeps its number and gets its other columns anew. One that is gone is not
    returned but stays stored (``listed`` is false), so that no number is given twice."""
    members = members.withColumn("listed", F.lit(True))
    if not table.exists():
        table.overwrite(members.withColumn(key, F.monotonically_increasing_id()))
        return table.read()
    start = table.read().agg(F.coalesce(F.max(key) + 1, F.lit(0))).first()[0]
    old = table.read().select(*[F.col(c).alias(f"__{c}") for c in (*members.columns, key)])
    same = F.lit(True)
    for c in identity:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    columns = [F.when(F.col("listed"), F.col(c)).otherwise(F.col(f"__{c}")).alias(c) for c in members.columns if c != "listed"]
    number = F.coalesce(f"__{key}", F.monotonically_increasing_id() + start).alias(key)
    table.overwrite(members.join(old, same, "full_outer").select(*columns, F.coalesce("listed", F.lit(False)).alias("listed"), number))
    return table.read().where("listed")


def with_unknown(rows: DataFrame, identity: Sequence[str], ids: DataFrame) -> DataFrame:
    """``rows`` with a number in ``copy`` that tells those equal in ``identity`` apart, and a row for each of ``ids`` with ``copy`` 0.

    Of the added rows, all columns but the id are NULL."""
    rest = [F.col(c).desc_nulls_last() for c in rows.columns if c not in identity] or [F.lit(0)]
    numbered = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*identity).orderBy(*rest)))
    return numbered.unionByName(ids.distinct().withColumn("copy", F.lit(0)), allowMissingColumns=True)


def publish_star(spark: SparkSession, database: str, silver: DataFrame, versions: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Write ``dim_customer``, ``dim_product`` and ``fact_sales`` below ``database`` and return them.

    A sale belongs to the version of its customer valid at its time; of several, to that which starts
    last, then to that which ends last. Every customer also has a member without location and
    times, for sales outside all versions, and so has every product missing from ``products``. NULL ids
    are ids like others, so no sale is lost."""
    tables = {name: ParquetTable(spark, f"{database}/{name}") for name in ("dim_customer", "dim_product", "fact_sales")}
    identity = ["Customer_ID", "valid_from", "Customer_Location"]
    customers = store_members(tables["dim_customer"], with_unknown(versions, identity, silver.select("Customer_ID")), [*identity, "copy"], "customer_key")
    sold, listed = silver.select("Product_ID").distinct(), products.select(F.col("Product_ID").alias("__id")).distinct()
    missing = sold.join(listed, F.col("Product_ID").eqNullSafe(F.col("__id")), "left_anti")
    items = store_members(tables["dim_product"], with_unknown(products, ["Product_ID"], missing), ["Product_ID", "copy"], "product_key")

    valid = customers.where("copy > 0").select(F.col("Customer_ID").alias("__customer"), "valid_from", "valid_to", F.col("customer_key").alias("version"))
    sales = silver.select("Transaction_ID", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price")
    found = interval_join(sales, valid, "Customer_ID", "Timestamp", "__customer", how="left")
    best = F.max(F.struct("valid_from", "valid_to", "version"))["version"].alias("version")
    linked = found.groupBy("Transaction_ID").agg(best, *[F.first(c).alias(c) for c in sales.columns[1:]])
    totals = F.sum(F.col("Quantity").cast("long")).alias("Total_Quantity"), from_cents(F.sum(revenue_cents())).alias("Total_Revenue")
    daily = linked.groupBy(F.to_date("Timestamp").alias("Sales_Date"), "Customer_ID", "version", "Product_ID").agg(*totals)

    unversioned = customers.where("copy = 0").select(F.col("Customer_ID").alias("__c"), F.col("customer_key").alias("unversioned"))
    item = items.groupBy(F.col("Product_ID").alias("__p")).agg(F.min("product_key").alias("product_key"))
    keyed = daily.join(unversioned, F.col("Customer_ID").eqNullSafe(F.col("__c"))).join(item, F.col("Product_ID").eqNullSafe(F.col("__p")))
    fact = keyed.select("Sales_Date", F.coalesce("version", "unversioned").alias("customer_key"), "product_key", "Total_Quantity", "Total_Revenue")
    tables["fact_sales"].overwrite(fact.repartitionByRange("Sales_Date", "customer_key", "product_key").sortWithinPartitions("Sales_Date"), ["Sales_Date"])
    return {"dim_customer": customers, "dim_product": items, "fact_sales": tables["fact_sales"].read()}


def star_schema_publish(spark: SparkSession, source: str) -> DataFrame:
    """Publish silver as a star schema and return the fact with the columns of its members."""
    lake = Lakehouse(spark, source)
    star = publish_star(spark, fresh_folder(spark, "star"), lake.silver(), lake.raw("customer_dim"), lake.raw("product_ref"))
    joined = star["fact_sales"].join(star["dim_customer"], "customer_key").join(star["dim_product"], "product_key")
    return joined.select(
        "Sales_Date", "customer_key", "product_key", "Customer_ID", "Customer_Location", "valid_from", "Product_ID", "category", "Total_Quantity", "Total_Revenue"
    )
