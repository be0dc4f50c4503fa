"""Find secrets in texts with a ledger of blobs that were scanned before.

Each text is a blob, named by the SHA-256 of its UTF-8 bytes. The ledger holds one row for
each blob and version of the rules: what was found, also when that was nothing. A run scans
only blobs that the ledger lacks for the current rules, adds them, and joins the findings
back to every row with that text. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import sent_if_small
from strata.session import checkpoint_root, fresh_folder

#: Raise it whenever a rule below changes: all blobs are then scanned again.
RULES_VERSION = 1

#: (kind, pattern, group whose length counts, least length). A match that is too short is
#: dropped, and the search goes on after it.
STANDARD_RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Credentials with a fixed prefix or frame, reported besides the standard kinds.
FURTHER_RULES = (
    ("private_key", r"-----BEGIN (?:[A-Z]{2,10} ){0,2}PRIVATE KEY-----", 0, 1),
    ("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 30),
    ("service_token", r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]+", 0, 20),
    ("url_password", r"://[^\x00-\x20/:@]{1,64}:[^\x00-\x20/:@]{3,64}@", 0, 1),
)
RULES = STANDARD_RULES + FURTHER_RULES
_FINDING = "struct<start:int,rank:int,kind:string,end:int>"


#: Findings that one fold adds to an array. Adding copies the array, so long lists are folded block by block.
_BLOCK = 256


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``_BLOCK`` items; an empty one gives none."""

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(whole), F.lit(_BLOCK))
        return F.when(F.size(whole) > 0, F.transform(starts, lambda at: F.slice(whole, at, _BLOCK))).otherwise(F.array())

    return F.transform(F.array(items), cut)[0]  # so that the items are worked out once, not for each block


def _found(text: Column, rank: int) -> Column:
    """All matches of one rule as structs with code point offsets.

    The text between matches and the matches themselves come as two arrays of the same
    order; their lengths add up to the offsets."""
    kind, pattern, group, least = RULES[rank]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), counted.alias("counted"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        finding = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["counted"]) >= least, F.concat(state["found"], F.array(finding))).otherwise(state["found"]).alias("found"))

    empty = F.array().cast(f"array<{_FINDING}>")

    def block(state: Column, parts: Column) -> Column:
        inner = F.aggregate(parts, F.struct(state["at"].alias("at"), empty.alias("found")), step)
        return F.aggregate(F.array(inner), state, lambda s, i: F.struct(i["at"].alias("at"), F.concat(s["found"], F.array(i["found"])).alias("found")))

    none = F.array().cast(f"array<array<{_FINDING}>>")
    scanned = F.aggregate(_blocks(parts), F.struct(F.lit(0).alias("at"), none.alias("found")), block, lambda s: F.flatten(s["found"]))
    return F.when(text.rlike(pattern), scanned).otherwise(empty)


def findings(text: Column) -> Column:
    """All findings of all rules in a text, by start, then in the order of the rules."""
    return F.array_sort(F.concat(*[_found(text, rank) for rank in range(len(RULES))]))


class BlobLedger:
    """Parquet table of scanned blobs: ``blob``, ``rules``, ``findings``. Each run appends its own files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """Each blob and rules version once, also when an interrupted run was repeated."""
        rows = self.spark.read.schema(f"blob string, rules int, findings array<{_FINDING}>").parquet(self.path)
        return rows.dropDuplicates(["blob", "rules"])

    def exists(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def scan(self, documents: DataFrame, rules: int = RULES_VERSION) -> DataFrame:
        """Scan what is new in ``documents`` (``doc_id``, ``text``) and return the ledger for these rules."""
        blobs = documents.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
        checkpoint_root(self.spark)  # sets a checkpoint folder where none is set
        unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
        if self.exists():
            unseen = unseen.join(self.read().where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
        chosen = sent_if_small(unseen.select(F.col("blob").alias("new_blob"), F.col("doc_id").alias("new_id")).checkpoint())
        new = blobs.join(chosen, (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("new_id")), "left_semi")
        new.select("blob", F.lit(rules).alias("rules"), findings(F.col("text")).alias("findings")).write.mode("append").parquet(self.path)
        return self.read().where(F.col("rules") == rules).drop("rules")


def secret_spans(documents: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Secrets in every document, scanned through ``ledger``.

    Returns ``doc_id``; the number of findings of each standard kind (``n_assign``,
    ``n_access``, ``n_hex``); ``base_sha256``, the digest of the standard findings as
    kind:start:end in code points; and ``spans``, all findings as text. NULL text is read
    as empty; documents without secrets are returned with zeros; repeated rows are each
    returned; other columns are ignored."""
    found = ledger.scan(documents)
    rows = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob")).join(found, "blob", "left")
    standard = F.filter("findings", lambda f: f["rank"] < len(STANDARD_RULES))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in STANDARD_RULES]
    return rows.select("doc_id", *counts, F.sha2(joined(standard), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def redact(documents: DataFrame, ledger: BlobLedger, mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``mark`` in the place of every secret; overlapping findings become one mark."""
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = ledger.scan(documents).where(F.size("findings") > 0).select(F.col("blob").alias("__blob"), F.col("findings").alias("__findings"))
    rows = documents.join(sent_if_small(found), blob == F.col("__blob"), "left")

    def cut(state: Column, f: Column) -> Column:
        gap = F.concat(F.substring(state["text"], state["at"] - state["base"] + 1, f["start"] - state["at"]), F.lit(mark))
        out = F.when(f["start"] >= state["at"], F.concat(state["out"], gap)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), state["base"].alias("base"), state["text"].alias("text"), out.alias("out"))

    def block(state: Column, findings: Column) -> Column:
        # A block works on its own stretch of the text, so that finding a place in it is quick.
        end = F.greatest(state["at"], F.array_max(F.transform(findings, lambda f: f["end"])))
        stretch = F.substring(F.col("text"), state["at"] + 1, end - state["at"])
        start = F.struct(state["at"].alias("at"), state["at"].alias("base"), stretch.alias("text"), F.lit("").alias("out"))
        inner = F.aggregate(findings, start, cut)
        return F.aggregate(F.array(inner), state, lambda s, i: F.struct(i["at"].alias("at"), F.concat(s["out"], F.array(i["out"])).alias("out")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    cleaned = F.aggregate(_blocks(F.col("__findings")), nothing, block, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return rows.withColumn("text", F.when(F.col("__findings").isNull(), F.col("text")).otherwise(cleaned)).select(*documents.columns)


def scan_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Secrets in every document with a ledger of its own for this run."""
    return secret_spans(documents, BlobLedger(spark, fresh_folder(spark, "secret-ledger")))
