"""Hand-worked cases of rules that many jobs share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.locations import canonical_location
from strata.functions.timestamps import matched_layout, parse_timestamp
from strata.operators.synth import inject_nulls, sample_rows
from strata.plans.lakehouse import source_signature


@pytest.mark.parametrize("text", ["+12025/03/05", "-2025/03/05", "03/05/+12025 10:00", "05-Mar--2025 10:00:00"])
def test_years_have_four_digits(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t"), matched_layout("t")).first()
    assert tuple(row) == (None, None)


def test_locations_ignore_case_beyond_ascii(spark):
    name = spark.createDataFrame([("ſILVERTON",)], "t string").select(canonical_location("t", ["Silverton"])).first()[0]
    assert name == "Silverton"


def test_repeated_rows_are_drawn_independently(spark):
    rows = spark.range(4000).select(F.lit(1).alias("k"), F.lit(2.5).alias("price"))
    kept = sample_rows(rows, 0.1, key=["k"]).count()
    blank = inject_nulls(rows, "price", "k", 0.05).where("price is null").count()
    assert 300 < kept < 500 and 130 < blank < 270


def test_replaced_nested_file_changes_the_source_version(spark, scratch_dir):
    source = f"{scratch_dir}/txn_raw.parquet/day=1"
    spark.range(3).coalesce(1).write.parquet(source)
    before = source_signature(spark, scratch_dir)
    assert source_signature(spark, scratch_dir) == before
    spark.range(1, 4).coalesce(1).write.mode("overwrite").parquet(source)
    assert source_signature(spark, scratch_dir) != before
