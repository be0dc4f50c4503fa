"""Turn legacy ARC web archives into WARC archives.

An ARC file starts with a record that names its version; the version fixes the fields of
the header line before each stored response, and that line declares the length of what
follows. WARC wants more of each record: an identifier, a full timestamp, a type and a
digest of the payload. These are made from what the ARC file has, so that converting the
same file again gives the same records. Of responses with the same payload one is kept
whole; the others refer to it and store their HTTP header alone.

Both kinds of archive are written and read by Spark's own file sources, as plain or gzip files.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, sent_if_small
from strata.session import checkpoint_root

#: Fields of the header line by version of the archive. The first may hold spaces.
HEADER_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
#: Payloads of fewer bytes are always stored whole.
LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one WARC file, and bytes of records sent on at once.
RECORDS_PER_FILE, _BATCH_BYTES = 4000, 8 << 20

#: Options of Spark's writers for gzip files that are quick to write.
PACKED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file in order, without the first, which describes the file.

    Raises ``ValueError`` for an unknown version and for a header line or a length that
    does not fit the file."""
    fields, at = HEADER_FIELDS[b"1"], 0
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].rstrip(b"\r") if end >= 0 else content[at:]
        if line.startswith(b"filedesc:"):  # written the same way in all versions but for the fields
            length = int(line.rsplit(b" ", 1)[1])
            version = content[end + 1 : end + 1 + length].split(b" ", 1)[0]
            if version not in HEADER_FIELDS:
                raise ValueError(f"unknown archive version {version!r}")
            fields, at = HEADER_FIELDS[version], end + 1 + length
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"no valid record at byte {at}: {line[:80]!r}")
        record = dict(zip(fields, values)) | {"at": at}
        at = end + 1 + int(values[-1])
        yield record | {"block": content[end + 1 : at]}


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of one WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode(errors="replace").split("\r\n")
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        if end < 0 or not version.startswith("WARC/") or "content-length" not in header:
            raise ValueError(f"no valid record at byte {at}")
        block = end + 4
        at = block + int(header["content-length"]) + 4
        yield header, content[block : at - 4]


def _flushed(rows: Iterator[tuple[int, dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, given with their size, in batches of bounded bytes."""
    waiting, size = [], 0
    for bytes_in_row, row in rows:
        waiting.append(row)
        size += bytes_in_row
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)


def unpacked(content: bytes) -> bytes:
    """The content of a file, which may be compressed with gzip."""
    return gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All responses in the ARC files of a folder.

    Returns ``record`` (a UUID from the file and place), ``url``, ``ip``, ``date`` (14 digits),
    ``type``, ``http`` (the HTTP header with its empty line) and ``payload`` (binary)."""
    text = pa.string()
    schema = pa.schema([("place", text), ("url", text), ("ip", text), ("date", text), ("type", text), ("http", text), ("payload", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                for record in parse_arc(unpacked(content.as_py())):
                    head, mark, payload = record["block"].partition(b"\r\n\r\n")
                    if not mark or not head.startswith(b"HTTP/"):
                        head, mark, payload = b"", b"", record["block"]
                    row = {c: record[c].decode(errors="replace") for c in ("url", "ip", "date", "type")}
                    yield len(payload), row | {"place": f"{name}:{record['at']}", "http": (head + mark).decode(errors="replace"), "payload": payload}

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    found = map_batches(files, lambda batches: _flushed(rows(batches), schema), "place string, url string, ip string, date string, type string, http string, payload binary")
    uuid = F.regexp_replace(F.md5("place"), "^(.{8})(.{4}).(.{3})(.{4})(.{12})$", "$1-$2-3$3-$4-$5")
    return found.select(uuid.alias("record"), *found.columns[1:])


def with_revisits(records: DataFrame, order: Column, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Add ``digest`` (hex SHA-1), ``size`` and ``refers_to``: of equal payloads, the record with the greatest ``order`` stays whole.

    Equal payloads are found by their digests, so payloads stay in place if few are repeated. A NULL
    payload has no digest and refers to nothing."""
    checkpoint_root(records.sparkSession)  # sets a checkpoint folder where none is set
    known = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long"), "__order": order})
    shared = known.where(F.col("size") >= least).groupBy("digest", "size").agg(F.max(F.struct("__order", "record"))["record"].alias("whole"), F.count("*").alias("__copies"))
    repeated = sent_if_small(shared.where("__copies > 1").drop("__copies").checkpoint())
    joined = known.join(repeated, ["digest", "size"], "left")
    return joined.withColumn("refers_to", F.when(F.col("whole") != F.col("record"), F.col("whole"))).drop("whole", "__order")


def write_warc(records: DataFrame, path: str) -> None:
    """Write a WARC record for each row of :func:`with_revisits` into new files in ``path``."""
    revisit = F.col("refers_to").isNotNull()
    date = F.regexp_extract("date", "^[0-9]{4,14}", 0)
    date = F.concat(date, F.substring(F.lit("00000101000000"), F.length(date) + 1, F.lit(14)))  # older files have dates without a time
    date = F.regexp_replace(date, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(revisit, "revisit").when(F.col("http") != "", "response").otherwise("resource")
    block_size = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size"))
    header = {
        "WARC-Type": kind, "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), "record", F.lit(">")), "WARC-Date": date,
        "WARC-Target-URI": F.nullif("url", F.lit("")), "WARC-IP-Address": F.nullif("ip", F.lit("")), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "WARC-Payload-Length": F.col("size"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE), "WARC-Refers-To": F.concat(F.lit("<urn:uuid:"), "refers_to", F.lit(">")),
        "Content-Type": F.when(F.col("http") != "", "application/http; msgtype=response").otherwise(F.col("type")), "Content-Length": block_size,
    }
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in header.items()]
    text = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "http", F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).options(**PACKED).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records in the WARC files of a folder: ``record``, ``record_type``, ``url``, ``digest``, ``size``, ``refers_to``, ``http`` and ``payload``."""
    text = pa.string()
    schema = pa.schema([("record", text), ("record_type", text), ("url", text), ("digest", text), ("size", pa.int64()), ("refers_to", text), ("http", text), ("payload", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for content in batch.column("content"):
                for header, block in parse_warc(unpacked(content.as_py())):
                    http, mark, payload = block.partition(b"\r\n\r\n") if header["content-type"].startswith("application/http") else (b"", b"", block)
                    ids = {name: header.get(field, "").removeprefix("<urn:uuid:").removesuffix(">") or None for name, field in (("record", "warc-record-id"), ("refers_to", "warc-refers-to"))}
                    digest, size = header["warc-payload-digest"].removeprefix("sha1:"), int(header["warc-payload-length"])
                    yield len(payload), ids | {"record_type": header["warc-type"], "url": header.get("warc-target-uri"), "digest": digest, "size": size, "http": (http + mark).decode(errors="replace"), "payload": payload}

    files = spark.read.format("binaryFile").load(path).select("content")
    return map_batches(files, lambda batches: _flushed(rows(batches), schema), "record string, record_type string, url string, digest string, size long, refers_to string, http string, payload binary")
