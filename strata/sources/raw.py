"""Raw source tables of the retail feed, with their declared schemas.

A source folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reading with a declared schema avoids inference and pins
the types the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TXN_RAW_SCHEMA = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer_Location", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

CUSTOMER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Customer_Location", T.StringType()),
        T.StructField("update_ts", T.TimestampType()),
    ]
)

CUSTOMER_CHANGE_ARRIVALS_SCHEMA = T.StructType([*CUSTOMER_UPDATES_SCHEMA.fields, T.StructField("arrival_ts", T.TimestampType())])

CUSTOMER_DIM_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Customer_Location", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)

PRODUCT_REF_SCHEMA = T.StructType(
    [
        T.StructField("Product_ID", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SCHEMAS = {
    "txn_raw": TXN_RAW_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "customer_change_arrivals": CUSTOMER_CHANGE_ARRIVALS_SCHEMA,
    "customer_dim": CUSTOMER_DIM_SCHEMA,
    "product_ref": PRODUCT_REF_SCHEMA,
}

#: Raw columns of a landed batch, before the ingestion time is stamped.
RAW_COLUMNS = [f.name for f in TXN_RAW_SCHEMA.fields][:7]


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source table; the project's tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(source_path(folder, name))
