"""Jobs over the raw transaction feed: bronze landing, the single cleansing
steps, and per-load quality profiles.

Each job takes a session and the folder holding the source tables and
returns a DataFrame. Jobs that must write a table write it to a fresh folder
under the shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.locations import canonical_location
from strata.functions.timestamps import matched_layout, parse_timestamp
from strata.operators import quality
from strata.operators.cleanse import deduplicate, group_median, impute_median, keep_positive
from strata.operators.layout import compact
from strata.plans.lakehouse import SILVER_KEEP_ORDER
from strata.plans.sql import LAYOUT_SQL, PARSED_TIMESTAMP_SQL, RAW_SQL
from strata.session import fresh_folder, use_utc
from strata.sources.raw import RAW_COLUMNS, TXN_RAW_SCHEMA, read_source, source_path
from strata.sources.tables import ParquetTable, SchemaMismatch


def _raw(spark: SparkSession, source: str) -> DataFrame:
    return read_source(use_utc(spark), source, "txn_raw")


# --- bronze ---------------------------------------------------------------

def _micros(at) -> int:
    """Epoch microseconds of a load time; naive datetimes are UTC."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return int(at.timestamp()) * 1_000_000 + at.microsecond


def batch_id(at) -> str:
    """Batch id of a load: its load time in epoch microseconds (zone-free)."""
    return str(at if isinstance(at, int) else _micros(at))


def append_batch(bronze: ParquetTable, batch: DataFrame, at) -> bool:
    """Land one batch: stamp it with its load time ``at`` and append it, repeats
    kept. A batch whose columns or types differ is refused (SchemaMismatch) and
    the table is unchanged; a batch already committed (same ``at``) is skipped.
    Returns whether rows were appended."""
    if [(f.name, f.dataType) for f in batch.schema.fields] != [(f.name, f.dataType) for f in TXN_RAW_SCHEMA.fields[:7]]:
        raise SchemaMismatch(f"raw batch schema {batch.schema.simpleString()} does not fit bronze")
    stamped = batch.withColumn("ingestion_timestamp", F.timestamp_micros(F.lit(_micros(at))))
    return bronze.append(stamped, [batch_id(at)]) is not None


def append_loads(bronze: ParquetTable, loads: DataFrame) -> bool:
    """Land many already-stamped loads (one per ingestion_timestamp) in one
    write: loads already committed are filtered out, the rest are appended and
    recorded in one commit. The load ids come from a distinct aggregate, whose
    size is the number of loads, not rows. Loads whose columns or types differ from bronze's
    are refused (SchemaMismatch) and leave it unchanged."""
    if [(f.name, f.dataType) for f in loads.schema.fields] != [(f.name, f.dataType) for f in TXN_RAW_SCHEMA.fields]:
        raise SchemaMismatch(f"schema of the loads {loads.schema.simpleString()} does not fit bronze")
    snap = bronze.snapshot()
    done = set(snap.batches) if snap else set()
    micros = F.unix_micros(F.col("ingestion_timestamp"))
    ids = [str(r[0]) for r in loads.select(micros).distinct().collect()]
    todo = [i for i in ids if i not in done]
    if not todo:
        return False
    if done:
        loads = loads.where(~micros.isin([int(i) for i in done]))
    return bronze.append(loads.select(*[f.name for f in TXN_RAW_SCHEMA.fields]), todo) is not None


BRONZE_INGEST_SQL = RAW_SQL


def bronze_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Land every load of the raw feed into a new bronze table and read it back.

    The feed is read with its own schema, so that columns that don't fit are refused, not dropped."""
    raw = use_utc(spark).read.parquet(source_path(source, "txn_raw"))
    bronze = ParquetTable(spark, fresh_folder(spark, "bronze"))
    append_loads(bronze, raw)
    return bronze.read()


COMPACT_BRONZE_SQL = RAW_SQL


def compact_bronze(spark: SparkSession, source: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact a bronze table (the raw feed, landed) into files near the target size."""
    raw = _raw(spark, source)
    bronze = ParquetTable(spark, fresh_folder(spark, "bronze"))
    append_loads(bronze, raw)
    compact(bronze, target_bytes)
    return bronze.read()


# --- single cleansing steps ---------------------------------------------------

PARSE_TRANSACTION_TIMESTAMPS_SQL = f"""SELECT Transaction_ID, ingestion_timestamp AT TIME ZONE 'UTC' AS ingestion_timestamp,
       Timestamp AS Timestamp_text, {PARSED_TIMESTAMP_SQL} AS Timestamp, {LAYOUT_SQL} AS layout
FROM txn_raw"""


def parse_transaction_timestamps(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return raw.select(
        "Transaction_ID", "ingestion_timestamp", F.col("Timestamp").alias("Timestamp_text"),
        parse_timestamp("Timestamp").alias("Timestamp"), matched_layout("Timestamp").alias("layout"),
    )


QUANTITY_VALIDITY_FILTER_SQL = f"SELECT * FROM ({RAW_SQL}) r WHERE Quantity > 0"


def quantity_validity_filter(spark: SparkSession, source: str) -> DataFrame:
    return keep_positive(_raw(spark, source))


PRODUCT_MEDIAN_PRICE_SQL = """SELECT Product_ID, CAST(count(Price) AS BIGINT) AS priced_rows,
       quantile_disc(Price, 0.5) AS median_price
FROM txn_raw WHERE Quantity > 0 GROUP BY Product_ID"""


def product_median_price(spark: SparkSession, source: str) -> DataFrame:
    kept = keep_positive(_raw(spark, source))
    return group_median(kept, "Product_ID", "Price", count_col="priced_rows").select(
        "Product_ID", F.col("priced_rows").cast("long"), "median_price"
    )


IMPUTE_MISSING_PRICES_SQL = f"""SELECT r.Transaction_ID, r.Customer_ID, r.Product_ID, r.Timestamp, r.Quantity,
       COALESCE(r.Price, m.median_price) AS Price, r.Customer_Location, r.ingestion_timestamp
FROM ({RAW_SQL}) r
LEFT JOIN (SELECT Product_ID, quantile_disc(Price, 0.5) AS median_price FROM txn_raw
           WHERE Quantity > 0 GROUP BY Product_ID) m ON r.Product_ID = m.Product_ID
WHERE r.Quantity > 0"""


def impute_missing_prices(spark: SparkSession, source: str) -> DataFrame:
    kept = keep_positive(_raw(spark, source))
    return impute_median(kept, "Price", "Product_ID").select(*[f.name for f in TXN_RAW_SCHEMA.fields])


DEDUP_TRANSACTIONS_SQL = f"""SELECT Transaction_ID, Customer_ID, Product_ID, Timestamp, Quantity, Price,
       Customer_Location, ingestion_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Transaction_ID
        ORDER BY ingestion_timestamp DESC NULLS LAST, Customer_ID DESC NULLS LAST, Product_ID DESC NULLS LAST,
                 Timestamp DESC NULLS LAST, Quantity DESC NULLS LAST, Price DESC NULLS LAST,
                 Customer_Location DESC NULLS LAST) AS rn
    FROM ({RAW_SQL}) r
) d WHERE rn = 1"""


def dedup_transactions(spark: SparkSession, source: str) -> DataFrame:
    """One row per exact id; the newest load's copy is kept."""
    raw = _raw(spark, source)
    return deduplicate(raw, "Transaction_ID", SILVER_KEEP_ORDER).select(*[f.name for f in TXN_RAW_SCHEMA.fields])


REMAP_LOCATIONS_SQL = """SELECT Transaction_ID, Customer_Location AS raw_location,
       COALESCE(CASE lower(regexp_replace(Customer_Location, '^\\s+|\\s+$', '', 'g'))
           WHEN 'north harbor' THEN 'North Harbor' WHEN 'ridgeview' THEN 'Ridgeview'
           WHEN 'lakemont' THEN 'Lakemont' WHEN 'pinecrest' THEN 'Pinecrest'
           WHEN 'stonebridge' THEN 'Stonebridge' WHEN 'eastfield' THEN 'Eastfield'
           WHEN 'westbrook' THEN 'Westbrook' WHEN 'silverton' THEN 'Silverton'
           WHEN 'maplewood' THEN 'Maplewood' WHEN 'brightwater' THEN 'Brightwater'
           WHEN 'kestrel bay' THEN 'Kestrel Bay' WHEN 'nørrevik' THEN 'Nørrevik' END, 'UNKNOWN') AS location
FROM txn_raw"""


def remap_locations(spark: SparkSession, source: str) -> DataFrame:
    raw = _raw(spark, source)
    return raw.select(
        "Transaction_ID", F.col("Customer_Location").alias("raw_location"),
        canonical_location("Customer_Location").alias("location"),
    )


# --- quality profiles -----------------------------------------------------

LOAD_QUALITY_SUMMARY_SQL = f"""SELECT ingestion_timestamp, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Customer_ID IS NULL) AS BIGINT) AS null_customer,
       CAST(count(*) FILTER (WHERE Product_ID IS NULL) AS BIGINT) AS null_product,
       CAST(count(*) FILTER (WHERE Timestamp IS NULL) AS BIGINT) AS null_timestamp,
       CAST(count(*) FILTER (WHERE Quantity IS NULL) AS BIGINT) AS null_quantity,
       CAST(count(*) FILTER (WHERE Price IS NULL) AS BIGINT) AS null_price,
       CAST(count(*) FILTER (WHERE Customer_Location IS NULL) AS BIGINT) AS null_location,
       CAST(count(*) FILTER (WHERE Quantity <= 0) AS BIGINT) AS bad_quantity,
       CAST(count(*) FILTER (WHERE Timestamp IS NOT NULL AND {PARSED_TIMESTAMP_SQL} IS NULL) AS BIGINT) AS unparsed_timestamp,
       CAST(count(*) - count(DISTINCT Transaction_ID) AS BIGINT) AS repeated
FROM ({RAW_SQL}) r GROUP BY ingestion_timestamp"""


def load_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    return quality.load_quality_summary(_raw(spark, source))


DUPLICATE_TRANSACTION_AUDIT_SQL = f"""SELECT Transaction_ID, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ingestion_timestamp) AS BIGINT) AS loads,
       min(ingestion_timestamp) AS first_load, max(ingestion_timestamp) AS last_load,
       count(DISTINCT (Customer_ID, Product_ID, Timestamp, Quantity, Price, Customer_Location)) > 1 AS differs
FROM ({RAW_SQL}) r GROUP BY Transaction_ID HAVING count(*) > 1"""


def duplicate_transaction_audit(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_transaction_audit(_raw(spark, source))


LATE_ARRIVAL_PROFILE_SQL = f"""SELECT ingestion_timestamp, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS unparsed,
       CAST(count(*) FILTER (WHERE ingestion_timestamp - t > INTERVAL 24 HOUR) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE t > ingestion_timestamp) AS BIGINT) AS future,
       CAST(max(CASE WHEN t <= ingestion_timestamp
                     THEN floor(epoch_us(ingestion_timestamp - t) / 86400000000) END) AS INTEGER) AS max_lag_days
FROM (SELECT ingestion_timestamp, {PARSED_TIMESTAMP_SQL} AS t FROM ({RAW_SQL}) r) x
GROUP BY ingestion_timestamp"""


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    return quality.late_arrival_profile(_raw(spark, source))


TIMESTAMP_LAYOUT_PROFILE_SQL = f"""SELECT CAST(date_trunc('month', ingestion_timestamp) AS DATE) AS load_month,
       {LAYOUT_SQL} AS layout, CAST(count(*) AS BIGINT) AS rows
FROM ({RAW_SQL}) r GROUP BY ALL"""


def timestamp_layout_profile(spark: SparkSession, source: str) -> DataFrame:
    return quality.timestamp_layout_profile(_raw(spark, source))


SILVER_REJECT_QUARANTINE_SQL = f"""SELECT Transaction_ID, ingestion_timestamp, Timestamp AS Timestamp_text, Quantity,
       'bad_quantity' AS reason
FROM ({RAW_SQL}) r WHERE Quantity IS NULL OR Quantity <= 0
UNION ALL
SELECT Transaction_ID, ingestion_timestamp, Timestamp AS Timestamp_text, Quantity, 'bad_timestamp' AS reason
FROM ({RAW_SQL}) r WHERE {PARSED_TIMESTAMP_SQL} IS NULL"""


def silver_reject_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Write the quarantine table of rejected or flagged bronze rows and read it back."""
    out = ParquetTable(spark, fresh_folder(spark, "quarantine"))
    out.overwrite(quality.reject_reasons(_raw(spark, source)))
    return out.read()


__all__ = [
    "append_batch", "append_loads", "bronze_ingest", "compact_bronze", "parse_transaction_timestamps",
    "quantity_validity_filter", "product_median_price", "impute_missing_prices", "dedup_transactions",
    "remap_locations", "load_quality_summary", "duplicate_transaction_audit", "late_arrival_profile",
    "timestamp_layout_profile", "silver_reject_quarantine", "RAW_COLUMNS",
]
