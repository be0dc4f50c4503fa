"""Running Python functions over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import ship_package

#: Text handled at once inside a task; one longer text is still handled whole.
PIECE_BYTES = 1 << 20
#: Rows that Spark hands to a task at once, unless the session says otherwise; one longer row still comes whole.
_BATCH_BYTES, _BATCH_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"

#: Rows of ids and other small columns up to this number are sent to every task.
SENT_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for a broadcast join if they are few; more of them are left to a shuffle.

    ``rows`` should be cheap to count, such as a checkpoint or a written table."""
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package made importable on the executors.

    Sets a limit for the bytes of a batch in sessions that have none: by default a batch has 10,000
    rows however long they are, and both Spark and the Python worker hold it several times."""
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    return df.mapInArrow(function, schema)


def texts_of(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``text``, NULL text read as empty."""
    return documents.select(*[F.col(c) for c in keep if c != "text"], F.coalesce(F.col("text"), F.lit("")).alias("text"))


def pieces(batches: Iterator[pa.RecordBatch], limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into runs of rows of about ``limit`` bytes of text."""
    import numpy as np

    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array):
    """UTF-8 bytes of a text column as one numpy array, and the offset of each row in it (with the end)."""
    import numpy as np

    column = texts.cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if buffers[2] is None or not len(offsets):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]
