"""Find benchmark passages in training documents.

Every benchmark item is cut into windows of consecutive words. The distinct windows form a
hash table that each task holds while it slides over the words of the documents: the first
and last word of a window are looked up first, and only the few places that match these
are compared word by word. All of it runs as DataFrame expressions; Spark sends the
windows to every task only while they are small, and otherwise shuffles both sides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a window.
WINDOW = 13
#: A document is contaminated from this share of its words on: one in twenty.
WORDS_PER_HIT = 20


def normalised_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and all non-ASCII characters, A to Z as a to z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (``words``) with the items that hold them (``items``).

    An item shorter than ``window`` is one window; one without words has none."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    cut = words.select("item", "all", starts.alias("start")).select("item", F.slice("all", F.col("start"), window).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places in documents where a window occurs: ``doc``, ``start``, ``size``, ``items``.

    ``documents`` has ``doc`` (a key of its rows) and ``words``."""
    windows = benchmark_windows(benchmark, window).withColumn("size", F.size("words"))
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most `window` numbers
    hits = None
    for size in sorted(sizes):
        ends = F.xxhash64(F.element_at("words", F.col("start")), F.element_at("words", F.col("start") + size - 1))
        places = documents.where(F.size("words") >= size).select("doc", "words", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
        table = windows.where(F.col("size") == size).select(F.col("words").alias("window"), "items", F.xxhash64(F.element_at("words", 1), F.element_at("words", -1)).alias("ends"))
        found = places.withColumn("ends", ends).join(table, "ends").where(F.slice("words", F.col("start"), size) == F.col("window"))
        found = found.select("doc", "start", F.lit(size).alias("size"), "items")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return documents.select("doc", F.lit(0).alias("start"), F.lit(0).alias("size"), F.array().cast("array<string>").alias("items")).where("false")
    return hits


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_hit: int = WORDS_PER_HIT) -> DataFrame:
    """How much of every document is benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items``, ``items_sha256`` (digest of the sorted ids of items that occur) and
    ``contaminated`` (at least one word in ``words_per_hit`` is hit). NULL or empty text and
    an empty benchmark give zeros; repeated rows are judged each; items with the same text
    all count; other columns are ignored."""
    rows = documents.select("doc_id", F.struct("doc_id", F.xxhash64("text")).alias("doc"), normalised_words(F.col("text")).alias("words"))
    hits = benchmark_hits(rows.select("doc", "words"), benchmark, window)
    # A repeated row finds its places again; each counts once.
    places = hits.groupBy("doc", "start").agg(F.max("size").alias("size"), F.flatten(F.collect_set("items")).alias("items"))
    before = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = places.withColumn("covered", F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0)))
    items = F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
    found = covered.groupBy("doc").agg(F.sum("covered").alias("n_hit"), items.alias("items"))
    counted = rows.select("doc_id", "doc", F.size("words").cast("long").alias("n_words")).join(found, "doc", "left")
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return counted.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )
