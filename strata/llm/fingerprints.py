"""Document fingerprints from closed syncmers of words.

A run of five words is an anchor if the word with the least hash is its first or last one.
Whether a run is chosen depends on its own words alone, so a passage keeps its anchors
wherever it stands, and an edit changes only the anchors that touch it. A fingerprint holds
all anchors of a text in text order, so that its size grows with the text and a passage is
found in a text of any length; likeness is the share of distinct anchors that two
fingerprints have in common. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.layout import bucketed

#: Words in a run.
RUN = 5
#: Ideographs and syllables of scripts without spaces count as words of their own.
_UNSPACED = r"([\x{2E80}-\x{D7FF}])"


def word_codes(text: Column) -> Column:
    """Hash of each word of a text."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.transform(F.array_remove(F.split(spaced, r"\s+"), ""), lambda w: F.xxhash64(w))


def with_fingerprint(rows: DataFrame, text: str, name: str, run: int = RUN) -> DataFrame:
    """Add the fingerprint of column ``text``: the hashes of all anchors in text order.

    A text in which no run is an anchor has its single words as anchors. Each step is a
    column of its own, so that Spark computes it once for a row."""
    codes, hashes = F.col("__codes"), F.col("__hashes")
    last = F.size(codes) - run

    def edge(i: Column) -> Column:
        return F.least(F.get(codes, i), F.get(codes, i + (run - 1))) <= F.least(*[F.get(codes, i + j) for j in range(1, run - 1)])

    starts = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), edge)
    runs = F.when(last >= 0, F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + j) for j in range(run)])))
    rows = rows.withColumn("__codes", word_codes(F.col(text))).withColumn("__hashes", runs)
    return rows.withColumn(name, F.when(F.size(hashes) > 0, hashes).otherwise(codes)).drop("__codes", "__hashes")


def with_likeness(rows: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the share of common anchors (0 to 1) among the distinct anchors of two fingerprints.

    Two texts without words are alike (1)."""
    rows = rows.withColumns({"__common": F.size(F.array_intersect(a, b)), "__either": F.size(F.array_union(a, b))})
    return rows.withColumn(name, F.when(F.col("__either") == 0, F.lit(1.0)).otherwise(F.col("__common") / F.col("__either"))).drop("__common", "__either")


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, in text order."""
    return F.concat_ws(" ", F.transform(fingerprint, lambda h: F.hex(h)))


def followed(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` from the row with the next greater ``key``; the last row is followed by the first.

    The rows are cut into ranges of the key; the first row of each range also visits the
    range before it, so that no range needs more than its own rows."""
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    cuts = keyed.agg(F.percentile_approx("__key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    placed = bucketed(keyed, ["__key"], [cuts or [0]]).withColumnRenamed("__b0", "__range")
    firsts = sorted(tuple(r) for r in placed.groupBy("__range").agg(F.min("__key")).collect())  # one row for each range
    if not firsts:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    visits = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    visited = placed.join(F.broadcast(spark.createDataFrame(visits, "__key long, __visits int")), "__key", "left")
    own, visit = (F.struct(F.lit(guest).alias("guest"), F.col(c).alias("range")) for guest, c in ((False, "__range"), (True, "__visits")))
    slots = visited.withColumn("__slot", F.explode(F.when(F.col("__visits").isNull(), F.array(own)).otherwise(F.array(own, visit))))
    slots = slots.withColumns({"__guest": F.col("__slot.guest"), "__range": F.col("__slot.range")})
    order = Window.partitionBy("__range").orderBy("__guest", "__key", *columns)
    following = slots.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("__guest")).select(*rows.columns, *[f"next_{c}" for c in columns])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint of every document and of an edited text, with their likeness.

    In the edited text the last quarter of the characters gives way to as many from the
    start of the next document (by ``doc_id``; NULL first). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document. NULL text is
    read as empty; a single document is followed by itself; repeated rows follow each
    other; other columns are ignored."""
    rows = with_fingerprint(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "print")
    size = F.length("text")
    moved = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - moved), F.substring("next_text", F.lit(1), moved))
    pairs = followed(rows, "doc_id", ["text", "print"]).select("doc_id", size.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    pairs = with_fingerprint(pairs.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_print")
    pairs = with_likeness(with_likeness(pairs, "print", "edited_print", "near_edited"), "print", "next_print", "near_next")
    texts = [written(F.col(c)).alias(name) for c, name in (("print", "fingerprint"), ("edited_print", "edited_fingerprint"))]
    return pairs.select("doc_id", "n_chars", "edited_sha256", *texts, "near_edited", "near_next")
