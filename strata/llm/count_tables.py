"""Large tables of counts with a fixed size: each task fills one, and Spark adds them up."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches

COUNTS_SCHEMA = "part int, counts binary"
#: Numbers that travel together, and groups of tasks that are added up first.
_PART, _GROUPS = 1 << 16, 8


def _packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [zlib.compress(np.minimum(p, 2**32 - 1).astype(np.uint32).tobytes(), 1) for p in parts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])


def counts_of_task(table: np.ndarray) -> pa.RecordBatch:
    """The table of one task in compressed parts, without those that are all zero."""
    parts = np.pad(table, (0, -len(table) % _PART)).reshape(-1, _PART)
    return _packed({int(i): parts[i] for i in np.flatnonzero(parts.any(axis=1))})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            sums[part] = sums.get(part, np.uint64(0)) + np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint32)
    if sums:
        yield _packed(sums)


def summed_counts(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of the tables of all tasks (counts stop at 2^32 - 1).

    The parts are added up within groups of tasks first, so that no task reads them all."""
    grouped = parts.withColumn("group", F.spark_partition_id() % _GROUPS).repartition("part", "group").drop("group")
    total = map_batches(map_batches(grouped, _added, COUNTS_SCHEMA).repartition("part"), _added, COUNTS_SCHEMA).toArrow()
    counts = np.zeros((-(-size // _PART), _PART), dtype=np.uint32)
    for part, packed in zip(total["part"].to_pylist(), total["counts"].to_pylist()):
        counts[part] = np.frombuffer(zlib.decompress(packed), dtype=np.uint32)
    return counts.ravel()[:size]
