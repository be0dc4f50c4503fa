"""Table store guarantees, compaction, Z-order file skipping, partition pruning
and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators import layout


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files_hit(spark, table, cond) -> float:
    """Files whose Parquet min/max statistics admit a row matching ``cond``."""
    import pyarrow.parquet as pq

    hits = 0
    files = [p for p, _ in table.data_files()]
    for p in files:
        md = pq.ParquetFile(p.replace("file:", "")).metadata
        ok = False
        for g in range(md.num_row_groups):
            stats = {md.row_group(g).column(i).path_in_schema: md.row_group(g).column(i).statistics
                     for i in range(md.num_columns)}
            if cond(stats):
                ok = True
        hits += ok
    return hits


def test_filters_and_projections_reach_the_scan(spark, sf001):
    from strata.plans.raw_jobs import quantity_validity_filter

    df = quantity_validity_filter(spark, sf001).select("Transaction_ID")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)]" in plan
    assert "ReadSchema: struct<Transaction_ID:string,Quantity:int>" in plan


def test_batch_plans_run_no_python(spark, sf001):
    from strata.plans import customer_jobs, gold_jobs, raw_jobs

    for job in (raw_jobs.load_quality_summary, gold_jobs.latest_location_per_customer, gold_jobs.sales_by_location_as_of,
                customer_jobs.dim_customer_integrity, customer_jobs.update_feed_validation):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
