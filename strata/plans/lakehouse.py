"""The batch lakehouse: bronze -> silver -> gold, as reusable steps.

``clean_transactions`` is the silver rule set. ``Lakehouse`` binds a source
folder to a folder of written tables (bronze, silver, customer dimension, fact,
calendar) so that downstream jobs read the tables instead of recomputing them;
a table is built once per source version and then read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleanse import deduplicate, impute_median, keep_positive, parse_timestamps
from strata.operators.star import FACT_COLUMNS, daily_fact, date_dimension
from strata.session import checkpoint_root, use_utc
from strata.sources.raw import read_source, source_path
from strata.sources.tables import ParquetTable

SILVER_COLUMNS = [
    "Product_ID", "Transaction_ID", "Customer_ID", "Timestamp", "Quantity", "Price", "Customer_Location",
    "ingestion_timestamp",
]

#: Which copy of a repeated transaction id survives: the newest load, then the
#: other columns (descending, NULLs last), so re-sent corrections win.
SILVER_KEEP_ORDER = [
    "ingestion_timestamp", "Customer_ID", "Product_ID", "Timestamp", "Quantity", "Price", "Customer_Location",
]


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Silver rules, in this order: parse the event-time text, keep Quantity > 0,
    fill NULL prices with the product's median over the kept rows (repeats
    included), then keep one row per exact Transaction_ID."""
    return (
        bronze.transform(parse_timestamps)
        .transform(keep_positive)
        .transform(impute_median)
        .transform(lambda df: deduplicate(df, "Transaction_ID", SILVER_KEEP_ORDER))
        .select(*SILVER_COLUMNS)
    )


def fact_layout(df: DataFrame) -> DataFrame:
    """Cluster fact rows by date, then customer and product, before a
    date-partitioned write: each task writes a contiguous key range, so a date
    is spread over several bounded files instead of one file per task and date
    (or one task per date)."""
    return df.repartitionByRange("Sales_Date", "Customer_ID", "Product_ID").sortWithinPartitions(
        "Sales_Date", "Customer_ID", "Product_ID"
    )


def write_fact(
    fact: DataFrame, target: ParquetTable, max_records_per_file: int = 5_000_000, properties: dict | None = None
):
    """Overwrite the fact table, partitioned by Sales_Date (NULL date included)."""
    return target.overwrite(
        fact_layout(fact.select(*FACT_COLUMNS)), ["Sales_Date"], max_records_per_file, properties=properties
    )


#: Raise it whenever the rules behind the derived tables change: kept tables are then built anew.
RULES_VERSION = 2


def source_signature(spark: SparkSession, folder: str, names=("txn_raw",)) -> str:
    """Identity of a source version: path, size and modification time of every file, and the rules applied to them."""
    parts = [str(RULES_VERSION)]
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path(folder, name))
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        parts.append(f"{name}:{files.agg(F.sum(each), F.count('*')).first()}:{source_path(folder, name)}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class Lakehouse:
    """Tables derived from one source folder, written once and then reused."""

    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = use_utc(spark)
        self.source = source
        self.root = root or f"{checkpoint_root(spark)}/strata/derived/{source_signature(spark, source)}"

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source, name)

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}")

    def _ensure(self, name: str, build) -> DataFrame:
        t = self.table(name)
        if not t.exists():
            try:
                build(t)
            except Exception:
                if not t.exists():
                    raise
        return t.read()

    def silver(self) -> DataFrame:
        return self._ensure("silver", lambda t: t.overwrite(clean_transactions(self.raw("txn_raw"))))

    def fact(self) -> DataFrame:
        return self._ensure("fact_sales", lambda t: write_fact(daily_fact(self.silver()), t))

    def calendar(self) -> DataFrame:
        return self._ensure("dim_date", lambda t: t.overwrite(date_dimension(self.fact())))
