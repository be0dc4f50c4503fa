"""Table layout jobs: compaction and Z-order clustering.

Both rewrite a ``ParquetTable`` into a new folder and commit it in one step,
so readers see the old or the new files, never a mix, and a failed rewrite
leaves the old version readable. Rows are never changed, only moved.

Z-ordering maps each clustering column to an 8-bit bucket by approximate
quantiles (robust to skewed keys: a hot key takes one bucket, the rest spread
evenly), interleaves the bucket bits into one Z-value and range-partitions by
it, so filters on either column, or on both, hit few files' min/max ranges.
The quantile split points are computed once per rewrite and inlined as
literals, so the range sampling and the write do not recompute them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import ParquetTable

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
Z_BITS = 8
#: Rows that one task sorts and writes; small rows compress so well that a file near the target size can hold far more.
TASK_ROWS = 2_000_000


def files_for(table: ParquetTable, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Number of output files near the target size, from the current files."""
    return max(1, math.ceil(table.size_bytes() / max(1, target_bytes)))


def tasks_for(df: DataFrame, files: int) -> int:
    """``files``, or more if a task would get over ``TASK_ROWS`` rows. Stored rows are counted from the files' footers."""
    return max(files, math.ceil(df.count() / TASK_ROWS))


def compact(table: ParquetTable, target_bytes: int = DEFAULT_TARGET_FILE_BYTES):
    """Rewrite the table into fewer files near ``target_bytes``.

    Unpartitioned tables are coalesced (no shuffle: each output task reads a
    run of input splits). Partitioned tables are range-partitioned by the
    partition columns and then a hash of the row: a large partition value is
    spread over several tasks (files near the target size), small ones share a
    task (one file each), and no clustering is introduced."""
    snap = table.snapshot()
    n = files_for(table, target_bytes)
    if snap.partition_by:

        def transform(df: DataFrame) -> DataFrame:
            spread = F.xxhash64(*[F.col(c) for c in df.columns])
            return df.repartitionByRange(tasks_for(df, n), *[F.col(p) for p in snap.partition_by], spread)

        return table.rewrite(transform, operation="compact")
    return table.rewrite(lambda df: df.coalesce(n), operation="compact")


def interleave(a: Column, b: Column, bits: int = Z_BITS) -> Column:
    """Morton code of two ``bits``-bit integers: bit i of a goes to 2i+1, of b to 2i."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("long"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("long"), 2 * i))
    return z


def split_points(df: DataFrame, cols: Sequence[str], bits: int = Z_BITS, accuracy: int = 10000) -> list[list[float]]:
    """Approximate quantile split points (2^bits - 1 per column) from one
    global ``percentile_approx`` aggregate, a mergeable sketch with partial
    results per task. The result has a fixed size whatever the data, so it is
    brought to the driver and used as literals."""
    probs = [i / (1 << bits) for i in range(1, 1 << bits)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"__s{i}") for i, c in enumerate(cols)]).first()
    return [list(row[i] or []) for i in range(len(cols))]


def bucketed(df: DataFrame, cols: Sequence[str], splits: list[list[float]]) -> DataFrame:
    """Add ``__b0``, ``__b1``...: each column's quantile bucket, by a binary
    search over its split points (Spark ML's Bucketizer, JVM side). NULL goes
    to bucket 0; repeated split points of a skewed column collapse into one."""
    from pyspark.ml.feature import Bucketizer

    inputs, outputs, arrays = [], [], []
    for i, (c, sp) in enumerate(zip(cols, splits)):
        inner = sorted(set(x for x in sp if x is not None and x == x))
        arrays.append([float("-inf"), *inner, float("inf")])
        df = df.withColumn(f"__v{i}", F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))))
        inputs.append(f"__v{i}")
        outputs.append(f"__bd{i}")
    out = Bucketizer(splitsArray=arrays, inputCols=inputs, outputCols=outputs, handleInvalid="keep").transform(df)
    for i in range(len(cols)):
        out = out.withColumn(f"__b{i}", F.col(f"__bd{i}").cast("int")).drop(f"__bd{i}", f"__v{i}")
    return out


def zorder_frame(df: DataFrame, cols: Sequence[str], bits: int = Z_BITS, accuracy: int = 10000) -> DataFrame:
    """``df`` with a ``__z`` column: Z-value of the quantile buckets of two columns."""
    if len(cols) != 2:
        raise ValueError("Z-ordering here clusters on exactly two columns")
    splits = split_points(df, cols, bits, accuracy)
    out = bucketed(df, cols, splits)
    return out.withColumn("__z", interleave(F.col("__b0"), F.col("__b1"), bits)).drop("__b0", "__b1")


def zorder(
    table: ParquetTable,
    cols: Sequence[str] = ("Customer_ID", "Product_ID"),
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    files: int | None = None,
    max_records_per_file: int | None = None,
):
    """Cluster the table on two columns by Z-order and compact it.

    Range partitioning by (partition columns, Z-value) gives each task a
    contiguous Z range within a partition value; sorting inside the task makes
    Parquet row-group statistics tight as well. Rows of one Z-value are ordered by
    the columns and a hash of the row, so that a frequent value can be split."""
    n, parts = files or files_for(table, target_bytes), table.snapshot().partition_by
    return table.rewrite(lambda df: clustered(df, parts, cols, n), max_records_per_file=max_records_per_file, operation="zorder")


def clustered(df: DataFrame, partition_by: Sequence[str], cols: Sequence[str], files: int) -> DataFrame:
    """``df`` laid out for a write in Z-order within its partitions, in ``files`` tasks or more (see ``tasks_for``)."""
    z = zorder_frame(df, cols).withColumn("__row", F.xxhash64(*df.columns))
    keys = [*partition_by, "__z", *cols]
    return z.repartitionByRange(tasks_for(df, files), *keys, "__row").sortWithinPartitions(*keys).drop("__z", "__row")


def maintain(table: ParquetTable, cols: Sequence[str] = ("Customer_ID", "Product_ID"), target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> str | None:
    """Compact and cluster what was written since the last call; returns the folder of the rows written anew.

    Of a partitioned table, the partitions with new files are written anew and the others stay.
    Of another table, new files are, together with small ones of earlier calls. The commit
    records what has been maintained, so with nothing new this does nothing and returns None."""
    done, parts = table.recorded(MAINTAINED), table.parts()
    new = {p for p in parts if p.split("/")[0] not in done}
    if not new:
        return None
    if table.snapshot().partition_by:
        touched = {table.partition_of(p) for p in new}
        taken = [p for p in parts if table.partition_of(p) in touched]
    else:
        taken = [p for p in parts if p in new or table.bytes_of([p]) < target_bytes / 2]
    files = max(1, math.ceil(table.bytes_of(taken) / target_bytes))
    return table.rewrite_parts(taken, lambda df: clustered(df, table.snapshot().partition_by, cols, files), MAINTAINED)


#: Property of a table that lists the folders written by ``maintain``.
MAINTAINED = "maintained"
