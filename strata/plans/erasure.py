"""Erasing customers from every stored table, as a deletion request demands."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.star import FACT_COLUMNS
from strata.plans.lakehouse import Lakehouse, write_fact
from strata.session import fresh_folder, use_utc
from strata.sources.raw import read_source
from strata.sources.tables import FILE_COLUMN, ParquetTable


def erase_rows(table: ParquetTable, column: str, values: Iterable, request: str) -> tuple[int, int, list[str]]:
    """Remove the rows with one of ``values`` from a table.

    Returns how many went, how many stay, and files that may still hold such rows.

    Only files that hold such rows are written anew. The numbers are committed with the data under
    the request's id, so asking again for the same request gives them again. Files and versions
    that could still show the rows are then deleted if this process wrote them; the others are returned."""
    done = json.loads(table.snapshot().properties.get("erased", "{}"))
    if done.get("request") != request:
        hit = F.coalesce(F.col(column).isin(list(values)), F.lit(False))
        rows = table.read_with_files()
        found = {r[0]: r[1] for r in rows.where(hit).groupBy(FILE_COLUMN).count().collect()}
        kept = rows.where(F.col(FILE_COLUMN).isin(list(found)) & ~hit).drop(FILE_COLUMN)
        removed = sum(found.values())
        done = {"request": request, "removed": removed, "remaining": rows.count() - removed}
        table.replace_files(found, kept if found else None, properties={"erased": json.dumps(done)}, operation="erase")
    return done["removed"], done["remaining"], table.drop_old_versions()


def erase_customers(spark: SparkSession, folder: str, names: list[str], customers: Iterable[int]) -> DataFrame:
    """Erase customers from the named tables below ``folder``; returns the rows removed and left for each.

    ``to_delete`` lists files of earlier runs that may still hold erased rows: their owner must delete them.

    The open request is kept in a table of its own, by a digest of the ids. Called again after a
    stop with the same customers, the request goes on with the tables still to do."""
    ids = sorted(set(customers))
    digest = hashlib.sha256(json.dumps(ids).encode()).hexdigest()
    requests = ParquetTable(spark, f"{folder}/erasures")
    schema = "request string, table_name string, removed bigint, remaining bigint, to_delete array<string>"
    if not requests.exists():
        requests.overwrite(spark.createDataFrame([], schema))
    state = requests.snapshot().properties
    request = state["open"] if state.get("open") and state.get("customers") == digest else uuid.uuid4().hex
    requests.replace_files([], None, properties={"open": request, "customers": digest}, operation="open")
    rows = [(request, name, *erase_rows(ParquetTable(spark, f"{folder}/{name}"), "Customer_ID", ids, request)) for name in names]
    result = spark.createDataFrame(rows, schema)
    requests.append(result, [request], {"open": "", "customers": ""})
    return result.drop("request")


ERASED_CUSTOMERS = (1000, 10000001)
STORED_TABLES = ["bronze", "silver", "fact_sales", "dim_customer", "customer_updates", "customer_change_arrivals"]


def customer_erasure(spark: SparkSession, source: str, customers: Iterable[int] = ERASED_CUSTOMERS) -> DataFrame:
    """Store the feed, silver, fact, dimension and change feeds in a new database and erase customers from all."""
    lake, folder = Lakehouse(use_utc(spark), source), fresh_folder(spark, "erasure")
    tables = {name: ParquetTable(spark, f"{folder}/{name}") for name in STORED_TABLES}
    tables["bronze"].overwrite(lake.raw("txn_raw"))
    tables["silver"].overwrite(lake.silver())
    write_fact(lake.fact().select(*FACT_COLUMNS), tables["fact_sales"])
    tables["dim_customer"].overwrite(lake.raw("customer_dim"))
    for name in STORED_TABLES[4:]:
        tables[name].overwrite(read_source(spark, source, name))
    return erase_customers(spark, folder, STORED_TABLES, customers).drop("to_delete")
