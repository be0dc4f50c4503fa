"""Hard negatives: for anchors and rows of their own label, the nearest-scoring rows of other labels.

Vectors are scored by the Four-Russians method. The components of an anchor are taken in groups
of eight, and for each group the sums of all 256 subsets are tabled once. A candidate's integer
components are stored as bit planes: one byte for each plane and group says which components have
that bit. The byte picks a subset's sum, the sums of a plane are added, and the planes are added
with shifts, which gives the inner product exactly.

Anchors and candidates are cut into tiles, and each pair of tiles is one piece of work of known
size, so no label and no anchor makes a task larger than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_folder, ship_package

#: Anchors in a tile, and anchors whose tables are held at once.
ANCHOR_TILE, TABLED = 4096, 64
#: Fewest and most candidates in a tile, and how many tiles there are between these bounds.
CANDIDATE_TILE, TILES = (512, 65536), 256


def subset_sums(anchors: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sums of all subsets of each eight components: groups x 256 x anchors."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bits of the components (two's complement), eight to a byte: planes x groups x vectors."""
    bits = vectors[None] >> np.arange(planes)[:, None, None] & 1
    return np.ascontiguousarray(np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1))


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores of each candidate (rows) with each tabled anchor (columns)."""
    total = None
    for plane in planes[::-1]:
        part = sums[0].take(plane[0], axis=0)
        for table, subsets in zip(sums[1:], plane[1:]):
            part += table.take(subsets, axis=0)
        total = -part if total is None else 2 * total + part  # the highest plane holds the sign
    return total


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as rows, filled up with zeros to ``width``."""
    column = table.column("vector").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((table.num_rows, width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _scored(anchors: pa.Table, candidates: pa.Table, width: int, planes: int):
    """Scores of a pair of tiles, for ``TABLED`` anchors at a time: the first anchor's place and anchors x candidates."""
    a, packed = _matrix(anchors, width), bit_planes(_matrix(candidates, width), planes)
    small = np.int32 if width << 2 * planes < 1 << 31 else np.int64
    for first in range(0, len(a), TABLED):
        sums = subset_sums(a[first : first + TABLED], small)
        steps = [inner_products(sums, packed[:, :, start : start + 1024]) for start in range(0, packed.shape[2], 1024)]
        yield first, np.concatenate(steps).T.astype(np.int64)


def _by_label(table: pa.Table) -> dict[int, pa.Table]:
    """The rows of each label."""
    table = table.sort_by("label")
    labels, starts = np.unique(table["label"].to_numpy(), return_index=True)
    return {int(x): table.slice(start, end - start) for x, start, end in zip(labels, starts, [*starts[1:], table.num_rows])}


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order by row, then falling score, then rising id."""
    return np.lexsort((ids, -scores, rows))


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Negatives for each anchor and positive, from ``vec_id``, ``label`` and ``embedding``.

    Components become ``floor(scale * x)`` and a score is the integer inner product. Anchors are the
    rows whose id is divisible by ``every``; their positives are the best-scoring ``positives`` other
    rows of their label. For each anchor and positive the ``negatives`` best-scoring rows of other
    labels are returned whose score is ``least`` to ``most`` percent of the positive's; ties go to
    the smaller id. A positive score of zero or less admits a negative only where that range holds one.

    Rows take no part if their id, label or vector is NULL or a component is NULL or not finite. Of rows that
    share an id, the one with the smallest label and vector stays. Shorter vectors count as
    filled up with zeros. Empty input gives an empty result; other columns are ignored. Scores must
    fit into 60 bits; larger components are refused with a ValueError."""
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()).where(finite)
    one = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
    path = fresh_folder(spark, "whole-vectors")
    one.select("id", "row.label", "row.vector").write.parquet(path)
    rows = spark.read.parquet(path)
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"), F.max(F.array_max("vector")).alias("high"), F.min(F.array_min("vector")).alias("low"),
                    F.count_if(F.col("id") % every == 0).alias("anchors")).first()
    width = -(-max(size["width"] or 0, 1) // 8) * 8
    planes = max(int(size["high"] or 0).bit_length(), int(-1 - (size["low"] or 0)).bit_length()) + 1
    if width.bit_length() + 2 * planes > 60:
        raise ValueError("components are too large for exact 64-bit scores")

    tile = min(max(size["rows"] // TILES, CANDIDATE_TILE[0]), CANDIDATE_TILE[1])
    across, down = -(-max(size["rows"], 1) // tile), -(-max(size["anchors"], 1) // ANCHOR_TILE)
    tasks = min(across * down, 4 * spark.sparkContext.defaultParallelism)

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own tile, once for each tile of the other side."""
        placed = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).repartition(tasks, "down", "across").groupBy("down", "across")

    # The two sides are read apart, so that Spark can tell their columns from each other.
    candidates = dealt(rows, "across", across, "down", down)
    anchors = spark.read.parquet(path).where(F.col("id") % every == 0)

    def best_positives(a: pa.Table, c: pa.Table) -> pa.Table:
        names, found = ["anchor_id", "positive_id", "positive_score"], []
        if a.num_rows and c.num_rows:
            theirs = _by_label(c)
            for label, own in _by_label(a).items():
                if label not in theirs:
                    continue
                other = theirs[label]
                own_ids, ids = own["id"].to_numpy(), other["id"].to_numpy()
                for first, scores in _scored(own, other, width, planes):
                    row, at = np.nonzero(own_ids[first : first + len(scores), None] != ids)
                    order = _best(row, scores[row, at], ids[at])
                    row, at = row[order], at[order]
                    kept = np.arange(len(row)) - np.searchsorted(row, row) < positives
                    row, at = row[kept], at[kept]
                    found.append(pa.table([own_ids[first + row], ids[at], scores[row, at]], names))
        return pa.concat_tables(found) if found else pa.table([pa.array([], pa.int64())] * 3, names)

    pairs = dealt(anchors, "down", down, "across", across).cogroup(candidates).applyInArrow(best_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    known = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def best_negatives(a: pa.Table, c: pa.Table) -> pa.Table:
        names, found = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], []
        if a.num_rows and c.num_rows:
            c = c.sort_by("id")
            ids, labels, own_ids, own_labels = c["id"].to_numpy(), c["label"].to_numpy(), a["id"].to_numpy(), a["label"].to_numpy()
            wanted = a["positives"].combine_chunks()
            owner = np.repeat(np.arange(a.num_rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
            positive_ids, goals = (wanted.flatten().field(k).to_numpy() for k in (0, 1))
            low, high = -(-least * goals // 100), most * goals // 100
            for first, scores in _scored(a, c, width, planes):
                mine = np.flatnonzero((owner >= first) & (owner < first + len(scores)))
                floor, ceiling = np.full(len(scores), np.iinfo(np.int64).max), np.full(len(scores), np.iinfo(np.int64).min)
                np.minimum.at(floor, owner[mine] - first, low[mine])
                np.maximum.at(ceiling, owner[mine] - first, high[mine])
                row, at = np.nonzero((scores >= floor[:, None]) & (scores <= ceiling[:, None]) & (own_labels[first : first + len(scores), None] != labels))
                order = _best(row, scores[row, at], ids[at])
                row, at = row[order], at[order]
                score = scores[row, at]
                starts = np.searchsorted(row, np.arange(len(scores) + 1))
                for k in mine:
                    start, end = starts[owner[k] - first], starts[owner[k] - first + 1]
                    start += np.searchsorted(-score[start:end], -high[k])  # the first that is low enough
                    near = slice(start, min(end, start + negatives))
                    fits = at[near][score[near] >= low[k]]
                    if len(fits):
                        found.append((np.full(len(fits), own_ids[owner[k]]), np.full(len(fits), positive_ids[k]), np.full(len(fits), goals[k]), ids[fits], scores[owner[k] - first, fits]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 5
        return pa.table(columns, names)

    seeking = dealt(anchors.join(known, "id"), "down", down, "across", across)
    near = seeking.cogroup(candidates).applyInArrow(best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    best = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
