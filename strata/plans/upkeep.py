"""Upkeep of stored tables apart from the loads: periodic maintenance, and withdrawal of faulty loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.layout import maintain
from strata.operators.star import daily_fact
from strata.plans.lakehouse import clean_transactions, write_fact
from strata.plans.pipeline import bring_up_to_date, open_tables, refresh_fact
from strata.plans.raw_jobs import append_loads, batch_id
from strata.session import fresh_folder, use_utc
from strata.sources.raw import read_source
from strata.sources.tables import FILE_COLUMN, ParquetTable

NEW_LOADS_FROM = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def maintained_dates(fact: ParquetTable, folder: str | None) -> DataFrame:
    """``row_count`` of each Sales_Date of the fact, and whether its rows are in ``folder``, as ``maintain`` returned it."""
    anew = F.col(FILE_COLUMN).startswith(folder) if folder else F.lit(False)
    return fact.read_with_files().groupBy("Sales_Date").agg(F.count("*").alias("row_count"), F.bool_or(anew).alias("rewritten"))


def lakehouse_maintenance(spark: SparkSession, source: str, since: dt.datetime = NEW_LOADS_FROM) -> DataFrame:
    """Maintain silver and fact as they were before ``since``, bring in all later loads, and maintain them again.

    Returns which dates of the fact the second maintenance wrote anew: those that the loads touched."""
    raw = read_source(use_utc(spark), source, "txn_raw")
    tables = open_tables(spark, fresh_folder(spark, "maintenance"))
    silver, fact, new = tables["silver"], tables["fact_sales"], F.col("ingestion_timestamp") >= F.lit(since)
    silver.overwrite(clean_transactions(raw.where(~new)))
    write_fact(daily_fact(silver.read()), fact)
    for table in (silver, fact):
        maintain(table)
    silver.overwrite(clean_transactions(raw))
    refresh_fact(fact, silver.read(), new)
    maintain(silver)
    return maintained_dates(fact, maintain(fact))


def withdraw_loads(tables: dict[str, ParquetTable], times: Iterable[dt.datetime | int]) -> None:
    """Remove loads from bronze, given by their load times, and bring silver, fact and calendar up to date.

    Only bronze files with rows of these loads are written anew. The same commit forgets the loads,
    so that corrected ones can land under the same times. Silver, fact and calendar are built anew,
    because the withdrawn prices take part in filled ones everywhere. Times that no load has
    are ignored. After a stop, calling this again does the tables that are left."""
    bronze = tables["bronze"]
    snap = bronze.snapshot()
    ids = {batch_id(t) for t in times}.intersection(snap.batches)
    if ids:
        hit = F.coalesce(F.unix_micros("ingestion_timestamp").isin([int(i) for i in ids]), F.lit(False))
        rows = bronze.read_with_files()
        files = [r[0] for r in rows.where(hit).select(FILE_COLUMN).distinct().collect()]
        kept = rows.where(F.col(FILE_COLUMN).isin(files) & ~hit).drop(FILE_COLUMN)
        count = int(snap.properties.get("withdrawals", 0)) + 1
        bronze.replace_files(files, kept, properties={"withdrawals": str(count)}, operation="withdraw", without=ids)
    for name in ("silver", "fact_sales", "dim_date"):
        bring_up_to_date(tables, name)


WITHDRAWN = (dt.datetime(2025, 11, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 17, tzinfo=dt.timezone.utc))


def load_withdrawal(spark: SparkSession, source: str, first: dt.datetime = WITHDRAWN[0], before: dt.datetime = WITHDRAWN[1]) -> DataFrame:
    """Land the feed, build the tables, and withdraw the loads of a time range; returns the fact afterwards."""
    tables = open_tables(use_utc(spark), fresh_folder(spark, "withdrawal"))
    append_loads(tables["bronze"], read_source(spark, source, "txn_raw"))
    for name in ("silver", "fact_sales", "dim_date"):
        bring_up_to_date(tables, name)
    start, end = int(batch_id(first)), int(batch_id(before))
    withdraw_loads(tables, [int(b) for b in tables["bronze"].snapshot().batches if b.isdigit() and start <= int(b) < end])
    return tables["fact_sales"].read()
