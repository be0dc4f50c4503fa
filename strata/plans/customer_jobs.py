"""Jobs over the customer history (type-2 dimension) and its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality, scd
from strata.operators.cleanse import latest_per_key
from strata.operators.synth import sample_rows
from strata.plans.dimension_merge import merge_updates, store_dimension
from strata.plans.lakehouse import Lakehouse
from strata.plans.sql import DIM_SQL, SILVER_SQL, UPDATES_SQL
from strata.session import fresh_folder, use_utc
from strata.sources.raw import CUSTOMER_DIM_SCHEMA, read_source
from strata.sources.tables import ParquetTable

#: Load time of the initial dimension in the published checks.
INITIAL_LOAD_AT = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
#: Instant of the published point-in-time snapshot.
SNAPSHOT_AT = dt.datetime(2025, 6, 15, 12, 0, tzinfo=dt.timezone.utc)


def _dim(spark: SparkSession, source: str) -> DataFrame:
    return read_source(use_utc(spark), source, "customer_dim")


def _updates(spark: SparkSession, source: str) -> DataFrame:
    return read_source(use_utc(spark), source, "customer_updates")


CURRENT_CUSTOMER_VERSIONS_SQL = f"SELECT * FROM ({DIM_SQL}) d WHERE is_current"


def current_customer_versions(spark: SparkSession, source: str) -> DataFrame:
    return scd.current_rows(_dim(spark, source))


CUSTOMER_SNAPSHOT_COMPARE_SQL = f"""SELECT u.Customer_ID, u.Customer_Location AS new_location, u.update_ts,
       c.Customer_Location AS current_location, c.Customer_ID IS NOT NULL AS matched
FROM ({UPDATES_SQL}) u LEFT JOIN (SELECT * FROM customer_dim WHERE is_current) c ON u.Customer_ID = c.Customer_ID"""


def customer_snapshot_compare(spark: SparkSession, source: str) -> DataFrame:
    return scd.compare_snapshot(_updates(spark, source), _dim(spark, source))


CUSTOMER_CHANGE_DETECTION_SQL = f"""SELECT * FROM ({CUSTOMER_SNAPSHOT_COMPARE_SQL}) x
WHERE NOT matched OR (new_location IS NOT NULL AND current_location IS NOT NULL AND new_location <> current_location)"""


def customer_change_detection(spark: SparkSession, source: str) -> DataFrame:
    return scd.scd2_changes(customer_snapshot_compare(spark, source))


SCD2_STAGED_CHANGES_SQL = f"""SELECT Customer_ID AS merge_key, Customer_ID, new_location AS Customer_Location, update_ts,
       update_ts AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current,
       CASE WHEN matched THEN Customer_ID END AS dim_customer_id
FROM ({CUSTOMER_CHANGE_DETECTION_SQL}) c
UNION ALL
SELECT CAST(NULL AS BIGINT) AS merge_key, Customer_ID, new_location AS Customer_Location, update_ts,
       update_ts AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current,
       Customer_ID AS dim_customer_id
FROM ({CUSTOMER_CHANGE_DETECTION_SQL}) c WHERE matched"""


def scd2_staged_changes(spark: SparkSession, source: str) -> DataFrame:
    return scd.scd2_stage(customer_change_detection(spark, source))


DIM_CUSTOMER_INITIAL_SQL = f"""SELECT Customer_ID, Customer_Location,
       TIMESTAMP '2025-09-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current
FROM (
    SELECT Customer_ID, Customer_Location,
           row_number() OVER (PARTITION BY Customer_ID
                              ORDER BY Timestamp DESC NULLS LAST, Transaction_ID DESC) AS rn
    FROM ({SILVER_SQL}) s) x
WHERE rn = 1"""


def initial_dimension(silver: DataFrame, at) -> DataFrame:
    """One current version per customer (NULL included) holding the location of
    its newest sale; rows without a time count only when nothing else exists."""
    latest = latest_per_key(silver, "Customer_ID", ["Timestamp", "Transaction_ID"], ["Customer_Location"])
    return scd.scd2_initial(latest, at)


def dim_customer_initial(spark: SparkSession, source: str, at: dt.datetime = INITIAL_LOAD_AT) -> DataFrame:
    """Open the customer dimension from silver and write it as a new table."""
    lake = Lakehouse(spark, source)
    out = ParquetTable(spark, fresh_folder(spark, "dim_customer"))
    out.overwrite(initial_dimension(lake.silver(), at))
    return out.read()


def _merge_sql(null_safe: bool, changes_only: bool = False) -> str:
    def diff(a: str, b: str) -> str:
        if null_safe:
            return f"NOT ({a} IS NOT DISTINCT FROM {b})"
        return f"({a} IS NOT NULL AND {b} IS NOT NULL AND {a} <> {b})"

    new_dimension = """SELECT Customer_ID, Customer_Location, valid_from,
       CASE WHEN close_now THEN close_ts ELSE valid_to END AS valid_to,
       CASE WHEN close_now THEN false ELSE is_current END AS is_current
FROM marked
UNION ALL
SELECT Customer_ID, new_loc, ts, TIMESTAMP '9999-12-31 00:00:00', true FROM dec"""
    changed_rows = """SELECT 'before' AS change_type, Customer_ID, Customer_Location, valid_from, valid_to, is_current
FROM marked WHERE close_now
UNION ALL
SELECT 'after', Customer_ID, Customer_Location, valid_from, close_ts, false FROM marked WHERE close_now
UNION ALL
SELECT 'opened', Customer_ID, new_loc, ts, TIMESTAMP '9999-12-31 00:00:00', true FROM dec"""
    return f"""WITH dim AS ({DIM_SQL}),
latest AS (
    SELECT Customer_ID, Customer_Location AS new_loc, update_ts AS ts FROM (
        SELECT *, row_number() OVER (PARTITION BY Customer_ID
                                     ORDER BY update_ts DESC, Customer_Location DESC NULLS LAST) AS rn
        FROM ({UPDATES_SQL}) u WHERE Customer_ID IS NOT NULL) x
    WHERE rn = 1),
per_key AS (
    SELECT l.Customer_ID, l.new_loc, l.ts, max(c.valid_from) AS cur_from, count(c.valid_from) > 0 AS has_cur,
           COALESCE(bool_or({diff('c.Customer_Location', 'l.new_loc')}), false) AS any_change
    FROM latest l LEFT JOIN (SELECT * FROM dim WHERE is_current) c ON l.Customer_ID = c.Customer_ID
    GROUP BY l.Customer_ID, l.new_loc, l.ts),
dec AS (
    SELECT *, has_cur AND ts > cur_from AS closes FROM per_key
    WHERE NOT has_cur OR (ts > cur_from AND any_change)),
marked AS (
    SELECT d.*, k.ts AS close_ts,
           d.is_current AND k.ts IS NOT NULL AND {diff('d.Customer_Location', 'k.new_loc')} AS close_now
    FROM dim d LEFT JOIN (SELECT * FROM dec WHERE closes) k ON d.Customer_ID = k.Customer_ID)
{changed_rows if changes_only else new_dimension}"""


DIM_CUSTOMER_SCD2_MERGE_SQL = _merge_sql(False)
DIM_CUSTOMER_MERGE_NULL_SAFE_SQL = _merge_sql(True)


def _merged(spark: SparkSession, source: str, feed: str = "customer_updates", **rules) -> ParquetTable:
    """A stored copy of the dimension after a feed was merged into it."""
    target = ParquetTable(spark, fresh_folder(spark, "dim_customer"))
    store_dimension(target, _dim(spark, source))
    merge_updates(target, read_source(spark, source, feed), **rules)
    return target


def dim_customer_scd2_merge(spark: SparkSession, source: str) -> DataFrame:
    """Apply the change feed to the customer dimension (type 2) and return it."""
    return _merged(spark, source).read()


def dim_customer_merge_null_safe(spark: SparkSession, source: str) -> DataFrame:
    """As dim_customer_scd2_merge, with NULL locations compared as values."""
    return _merged(spark, source, null_safe=True).read()


DIM_CUSTOMER_MERGE_CHANGES_SQL = _merge_sql(False, changes_only=True)


def dim_customer_merge_changes(spark: SparkSession, source: str) -> DataFrame:
    """Merge the change feed into the dimension and return the changed rows that the merge published."""
    return _merged(spark, source).read_changes().select("change_type", *scd.DIM_COLUMNS)


def dim_customer_merge_history_only_keys(spark: SparkSession, source: str) -> DataFrame:
    """Merge the feed of late deliveries; a customer with closed versions only gets none that starts inside its history."""
    return _merged(spark, source, "customer_change_arrivals", keep_history=True).read()


LATEST_UPDATE_PER_CUSTOMER_SQL = f"""SELECT Customer_ID, Customer_Location, update_ts, updates FROM (
    SELECT Customer_ID, Customer_Location, update_ts, CAST(count(*) OVER (PARTITION BY Customer_ID) AS BIGINT) AS updates,
           row_number() OVER (PARTITION BY Customer_ID
                              ORDER BY update_ts DESC, Customer_Location DESC NULLS LAST) AS rn
    FROM ({UPDATES_SQL}) u WHERE Customer_ID IS NOT NULL) x
WHERE rn = 1"""


def latest_update_per_customer(spark: SparkSession, source: str) -> DataFrame:
    return scd.latest_update_per_key(_updates(spark, source), count_col="updates").select(
        "Customer_ID", "Customer_Location", "update_ts", F.col("updates").cast("long")
    )


CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""SELECT Customer_ID, Customer_Location, valid_from, valid_to FROM ({DIM_SQL}) d
WHERE valid_from <= TIMESTAMP '2025-06-15 12:00:00' AND TIMESTAMP '2025-06-15 12:00:00' < valid_to"""


def customer_snapshot_as_of(spark: SparkSession, source: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    return scd.versions_as_of(_dim(spark, source), at)


DIM_CUSTOMER_INTEGRITY_SQL = f"""WITH d AS ({DIM_SQL}),
ordered AS (
    SELECT *, max(valid_to) OVER (PARTITION BY Customer_ID ORDER BY valid_from, valid_to
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM d WHERE valid_to > valid_from),
ov AS (SELECT Customer_ID, bool_or(COALESCE(valid_from < prev_end, false)) AS overlap FROM ordered GROUP BY 1),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM d),
after_end AS (
    SELECT DISTINCT a.id, a.Customer_ID, a.valid_to AS t FROM numbered a JOIN numbered b
    ON a.Customer_ID = b.Customer_ID AND a.id <> b.id AND b.valid_from > a.valid_to),
gaps AS (SELECT id FROM after_end ANTI JOIN numbered c
         ON after_end.Customer_ID = c.Customer_ID AND c.valid_from <= after_end.t AND after_end.t < c.valid_to),
rows_ AS (SELECT n.*, n.id IN (SELECT id FROM gaps) AS gap_row FROM numbered n),
k AS (
    SELECT r.Customer_ID, CAST(count(*) AS BIGINT) AS versions, sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS n_cur,
           bool_or(valid_to <= valid_from) AS bad_interval, bool_or(gap_row) AS gap,
           bool_or((is_current AND valid_to <> TIMESTAMP '9999-12-31 00:00:00')
                   OR (NOT is_current AND valid_to = TIMESTAMP '9999-12-31 00:00:00')) AS flag_mismatch
    FROM rows_ r GROUP BY r.Customer_ID)
SELECT k.Customer_ID, i.issue, k.versions
FROM k LEFT JOIN ov ON k.Customer_ID = ov.Customer_ID,
     (VALUES ('no_current'), ('many_current'), ('bad_interval'), ('overlap'), ('gap'), ('flag_mismatch')) i(issue)
WHERE (i.issue = 'no_current' AND k.n_cur = 0) OR (i.issue = 'many_current' AND k.n_cur > 1)
   OR (i.issue = 'bad_interval' AND k.bad_interval) OR (i.issue = 'overlap' AND COALESCE(ov.overlap, false))
   OR (i.issue = 'gap' AND k.gap) OR (i.issue = 'flag_mismatch' AND k.flag_mismatch)"""


def dim_customer_integrity(spark: SparkSession, source: str) -> DataFrame:
    return scd.integrity_issues(_dim(spark, source))


LOCATION_TRANSITIONS_SQL = f"""WITH d AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({DIM_SQL}) v)
SELECT a.Customer_Location AS from_location, b.Customer_Location AS to_location,
       CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT a.Customer_ID) AS BIGINT) AS customers
FROM d a JOIN d b ON a.Customer_ID = b.Customer_ID AND a.valid_to = b.valid_from AND a.id <> b.id
GROUP BY 1, 2"""


def location_transitions(spark: SparkSession, source: str) -> DataFrame:
    return scd.transitions(_dim(spark, source))


CUSTOMER_SCD1_UPSERT_SQL = f"""WITH start AS (
    SELECT Customer_ID, Customer_Location AS loc, valid_from AS updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY Customer_ID
                                     ORDER BY valid_from DESC, Customer_Location DESC NULLS LAST) AS rn
        FROM ({DIM_SQL}) d WHERE is_current) x
    WHERE rn = 1),
feed AS (
    SELECT Customer_ID, Customer_Location AS loc, update_ts AS ts FROM (
        SELECT *, row_number() OVER (PARTITION BY Customer_ID
                                     ORDER BY update_ts DESC, Customer_Location DESC NULLS LAST) AS rn
        FROM ({UPDATES_SQL}) u WHERE Customer_ID IS NOT NULL) y
    WHERE rn = 1)
SELECT COALESCE(s.Customer_ID, f.Customer_ID) AS Customer_ID,
       CASE WHEN f.Customer_ID IS NOT NULL AND (s.Customer_ID IS NULL OR f.ts > s.updated_at) THEN f.loc ELSE s.loc END
           AS Customer_Location,
       CASE WHEN f.Customer_ID IS NOT NULL AND (s.Customer_ID IS NULL OR f.ts > s.updated_at) THEN f.ts ELSE s.updated_at END
           AS updated_at
FROM start s FULL OUTER JOIN feed f ON s.Customer_ID = f.Customer_ID"""


def customer_scd1_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the newest change per customer into a one-row-per-customer table."""
    target = ParquetTable(spark, fresh_folder(spark, "customer_current"))
    target.overwrite(scd.scd1_start(_dim(spark, source)))
    target.overwrite(scd.scd1_upsert(target.read(), _updates(spark, source)))
    return target.read()


def sample_customers(spark: SparkSession, source: str, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    """Seeded 10% Bernoulli sample of the current versions; each row's draw is
    a hash of the seed and the row, so the same rows come out at any layout."""
    cur = scd.current_rows(_dim(spark, source))
    return sample_rows(cur, fraction, seed, key=[f.name for f in CUSTOMER_DIM_SCHEMA.fields])


UPDATE_FEED_VALIDATION_SQL = f"""WITH u AS ({UPDATES_SQL}),
rec AS (SELECT Customer_ID, Customer_Location, update_ts, CAST(count(*) AS BIGINT) AS copies FROM u GROUP BY ALL),
newest AS (SELECT Customer_ID, max(update_ts) AS newest FROM rec WHERE Customer_ID IS NOT NULL GROUP BY 1),
inst AS (SELECT Customer_ID, update_ts, count(*) AS locs FROM rec WHERE Customer_ID IS NOT NULL GROUP BY 1, 2),
cur AS (SELECT * FROM ({DIM_SQL}) d WHERE is_current),
cur_stats AS (SELECT Customer_ID, max(valid_from) AS cur_from FROM cur GROUP BY 1),
chg AS (SELECT r.Customer_ID, r.Customer_Location, r.update_ts,
               bool_or(c.Customer_Location IS NOT NULL AND c.Customer_Location <> r.Customer_Location) AS differs
        FROM rec r JOIN cur c ON r.Customer_ID = c.Customer_ID GROUP BY 1, 2, 3)
SELECT r.Customer_ID, r.Customer_Location, r.update_ts, r.copies,
       CASE WHEN r.Customer_ID IS NULL THEN 'null_key'
            WHEN n.newest > r.update_ts THEN 'superseded'
            WHEN i.locs > 1 THEN 'conflict'
            WHEN cs.cur_from IS NOT NULL AND r.update_ts <= cs.cur_from THEN 'stale'
            WHEN cs.cur_from IS NULL THEN 'new_key'
            WHEN r.Customer_Location IS NULL THEN 'null_location'
            WHEN COALESCE(ch.differs, false) THEN 'change'
            ELSE 'no_change' END AS status
FROM rec r
LEFT JOIN newest n ON r.Customer_ID = n.Customer_ID
LEFT JOIN inst i ON r.Customer_ID = i.Customer_ID AND r.update_ts = i.update_ts
LEFT JOIN cur_stats cs ON r.Customer_ID = cs.Customer_ID
LEFT JOIN chg ch ON r.Customer_ID = ch.Customer_ID AND r.Customer_Location IS NOT DISTINCT FROM ch.Customer_Location
                 AND r.update_ts = ch.update_ts"""


def update_feed_validation(spark: SparkSession, source: str) -> DataFrame:
    """Write the feed validation table and a quarantine table of records
    without a key, and return the validation table."""
    root = fresh_folder(spark, "feed_validation")
    validation = ParquetTable(spark, f"{root}/validation")
    validation.overwrite(quality.update_feed_validation(_updates(spark, source), _dim(spark, source)))
    checked = validation.read()
    ParquetTable(spark, f"{root}/quarantine").overwrite(checked.where(F.col("status") == "null_key"))
    return checked
