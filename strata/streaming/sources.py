"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.raw import SCHEMAS, source_path


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``path`` (at any depth) as a stream, read with
    ``schema`` (no inference). A single file is streamed through its folder
    with a file-name filter, since the file source watches folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_source(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A source table of the feed as a stream with its declared schema."""
    return stream_files(spark, source_path(folder, name), SCHEMAS[name], max_files_per_trigger)


def stream_file_paths(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of newly arriving Parquet files under ``path`` as a stream. The
    binary-file source is projected to the path, so file contents are never
    read; a caller can inspect each file before reading it."""
    binary = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(binary)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        return reader.load(path).select("path")
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).load(folder).select("path")
