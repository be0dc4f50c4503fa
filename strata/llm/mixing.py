"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of fixed length. The mix is a row of slots, cut
into output shards; how many slots of a shard each source gets is a multinomial draw over what the
sources still have to give. A source's slots are numbered over all shards, and a pseudorandom
permutation of its block numbers says which block each slot takes; when all blocks were taken
once, the next permutation starts. Slots and blocks are then joined by block number, so the mix
is an ordinary shuffle join and no source is read or held as a whole.

Draws are made in tasks: the slots are halved again and again, each half's counts are drawn from
those of the whole with a seed of its own, and a task follows the halves that lead to its shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import fresh_folder, ship_package

WORD = r"[^ \t-\r]+"
#: Words in a block, blocks in an output shard, and rows whose places are counted in one group.
BLOCK_WORDS, SHARD_BLOCKS, GROUP_ROWS = 128, 4096, 5000


def target_sizes(sizes: list[int], weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Share ``share`` times the sum of ``sizes`` by weights, none above ``most`` times its size.

    The weights repeat over the sources in turn. What a source can't take is shared again by
    weight among those that still can."""
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    able = list(range(len(sizes)))
    while able:
        unit = left / sum(weight[i] for i in able)
        full = [i for i in able if unit * weight[i] >= most * sizes[i]]
        for i in full or able:
            targets[i] = most * sizes[i] if full else unit * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        able = [i for i in able if i not in set(full)]
    return targets


def draw(rng: np.random.Generator, slots: int, left: np.ndarray) -> np.ndarray:
    """Deal ``slots`` to sources by multinomial draws over ``left``, and never more than that.

    What falls to a source beyond its rest is drawn again over the sources that have some left."""
    drawn = np.zeros_like(left)
    while (missing := slots - drawn.sum()) > 0:
        rest = left - drawn
        drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
    return drawn


def shard_counts(shard: int, shards: int, blocks: int, totals: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots each source has before a shard, and in it. All shards but the last have ``blocks`` slots."""
    first, last, before, inside = 0, shards, np.zeros_like(totals), totals
    while last - first > 1:
        middle = (first + last) // 2
        left = draw(np.random.default_rng([seed, first, last]), (middle - first) * blocks, inside)
        if shard < middle:
            last, inside = middle, left
        else:
            first, before, inside = middle, before + left, inside - left
    return before, inside


def permuted(places: np.ndarray, size: int, *seed: int) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``size - 1`` at ``places``: a Feistel network over the next power
    of four, repeated for places that it sends beyond the size."""
    half = max((int(size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(list(seed)).integers(1, 1 << 63, (4, 2), dtype=np.uint64)
    out = places.astype(np.uint64)
    waiting = np.arange(len(out))
    while len(waiting):
        high, low = out[waiting] >> np.uint64(half), out[waiting] & mask
        for add, factor in keys:
            mixed = (low + add) * (factor | np.uint64(1))
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ (mixed >> np.uint64(32) & mask)
        out[waiting] = high << np.uint64(half) | low
        waiting = waiting[out[waiting] >= size]
    return out.astype(np.int64)


def packed(documents: DataFrame, *keep: str) -> DataFrame:
    """The rows of ``documents`` with ``size`` (words) and ``first_word``, the row's place among all words of its source.

    The order within a source is pseudorandom, and the same in every run. Places are counted within
    groups of rows and then over the groups, so a source of any size is spread over tasks. The
    columns ``doc_id``, ``source`` and ``keep`` are written once, so that texts are read once."""
    spark, text = documents.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    path = fresh_folder(spark, "sized-documents")
    columns = [F.col("doc_id"), F.col("source").cast("string").alias("source"), *[F.col(c) for c in keep]]
    documents.select(*columns, F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("mark")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = max(rows.count() // GROUP_ROWS, 1)
    rows = rows.withColumn("part", F.pmod("mark", F.lit(groups)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy("mark", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return joined.select("doc_id", "source", *keep, "size", (F.col("start") + F.col("earlier")).alias("first_word"))


def source_targets(rows: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``rows`` (``source``, ``size``).

    The weights go by code point of the source's name, NULL last. One row for each source passes
    through the driver."""
    found = sorted(map(tuple, rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    targets = target_sizes([size for _, size in found], weights, share, most)
    return rows.sparkSession.createDataFrame([(*r, float(t)) for r, t in zip(found, targets)], "source string, source_size long, target double")


def slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as numbers: ``shard``, ``slot`` in it, ``source``, and which ``block`` of the source goes there."""
    spark = targets.sparkSession
    ship_package(spark)
    sources = [r for r in targets.collect() if r["source_size"]]
    counts = [-(-r["source_size"] // BLOCK_WORDS) for r in sources]
    totals = np.array([round(r["target"] * n / r["source_size"]) for r, n in zip(sources, counts)], dtype=np.int64)
    names = np.array([r["source"] for r in sources], dtype=object)
    shards = -(-int(totals.sum()) // SHARD_BLOCKS)

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(i) for frame in frames for i in frame["id"]):
            before, inside = shard_counts(shard, shards, SHARD_BLOCKS, totals, seed)
            blocks = []
            for s in np.flatnonzero(inside):
                turn, place = np.divmod(np.arange(before[s], before[s] + inside[s]), counts[s])
                blocks += [permuted(place[turn == t], counts[s], seed, 1, int(s), int(t)) for t in np.unique(turn)]
            slot = permuted(np.arange(inside.sum()), int(inside.sum()), seed, 2, shard)
            yield pd.DataFrame({"shard": shard, "slot": slot, "source": np.repeat(names, inside), "block": np.concatenate(blocks)})

    return spark.range(shards).mapInPandas(fill, "shard long, slot long, source string, block long")


def mixed_pieces(rows: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix, from ``packed`` rows: which words of which document each slot takes.

    Returns ``shard``, ``slot``, the columns of ``rows``, ``skipped`` (words of the document before
    the piece) and ``words``. A slot whose block reaches over documents has a row for each."""
    first, last = F.col("first_word"), F.col("first_word") + F.col("size")
    block, width = F.col("part"), F.lit(BLOCK_WORDS)
    begin = F.greatest(first, block * width)
    cut = rows.where("size > 0").withColumn("part", F.explode(F.sequence(F.floor(first / width), F.floor((last - 1) / width))))
    cut = cut.withColumns({"skipped": begin - first, "words": F.least(last, (block + 1) * width) - begin})
    # Spark can't know how many slots a shard has, and would take them for few enough to broadcast.
    places = slots(targets, seed).withColumnRenamed("source", "from").hint("merge")
    return places.join(cut, F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("part"))).drop("from", "part", "block")


def mixed_texts(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: ``shard``, ``slot`` and ``text``, up to ``BLOCK_WORDS`` words joined by spaces.

    Documents without words give nothing; NULL is a source like others; repeated rows count each;
    other columns are ignored."""
    rows = packed(documents, "text")
    pieces = mixed_pieces(rows.drop("text"), source_targets(rows), seed)
    # One row for each document, so that its text is cut into words once.
    wanted = pieces.groupBy("source", "first_word", "doc_id").agg(F.collect_list(F.struct("shard", "slot", "skipped", "words")).alias("pieces"))
    texts = rows.where("size > 0").select(F.col("source").alias("of"), F.col("first_word").alias("at"), "text")
    found = wanted.join(texts, F.col("source").eqNullSafe(F.col("of")) & (F.col("first_word") == F.col("at")))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, pieces, first in zip(frame["text"], frame["pieces"], frame["first_word"]):
                words = re.findall(WORD, text)
                yield pd.DataFrame([(p["shard"], p["slot"], first + p["skipped"], " ".join(words[p["skipped"] : p["skipped"] + p["words"]])) for p in pieces], columns=["shard", "slot", "at", "text"])

    parts = found.select("first_word", "text", "pieces").mapInPandas(cut, "shard long, slot long, at long, text string")
    return parts.groupBy("shard", "slot").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda p: p["text"]), " ").alias("text"))


def mixed_amounts(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for NULL), ``source_size``, ``target`` (words that
    the document's source should give) and ``taken``, at most twice the size. Repeated rows count each."""
    rows = packed(documents)
    targets = source_targets(rows)
    taken = mixed_pieces(rows, targets, seed).groupBy("doc_id", "source", "size", "first_word").agg(F.sum("words").alias("taken"))
    # A place among the words of a source belongs to one document, unless it has no words.
    used = taken.select(F.col("source").alias("of"), F.col("first_word").alias("at"), "taken")
    all_rows = rows.join(used, F.col("source").eqNullSafe(F.col("of")) & (F.col("first_word") == F.col("at")) & (F.col("size") > 0), "left")
    goals = targets.withColumnRenamed("source", "name")
    return all_rows.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
