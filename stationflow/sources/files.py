"""Readers for files: JSON-lines events, CSV, and whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.operators.ingest import parse_events, split_invalid_events
from stationflow.session import ensure_utc, path_exists
from stationflow.sinks.files import CSV_OPTIONS

LINE = "value string"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines as a ``value`` column (declared schema, nothing inferred).
    Only a line feed ends a line, so a carriage return stays in its line."""
    ensure_utc(spark)
    return spark.read.schema(LINE).text(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             require_success: bool = True) -> DataFrame:
    """CSV with a header. Quoted fields may span lines. Without a schema the
    types are inferred (ad-hoc use only). With ``require_success`` the folder
    must carry the writer's _SUCCESS marker, so a reader never sees a
    half-written hand-off."""
    ensure_utc(spark)
    if require_success and not path_exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        raise FileNotFoundError(f"{path} has no _SUCCESS marker yet")
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_documents(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """One row per file of a folder: ``file_name``, ``content`` (the whole
    text, line breaks kept) for text; the parsed object for JSON."""
    ensure_utc(spark)
    if fmt == "text":
        df = spark.read.text(path, wholetext=True)
        return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    if fmt == "json":
        df = spark.read.option("multiLine", "true").json(path)
        return df.select("*", F.col("_metadata.file_name").alias("file_name"))
    raise ValueError(f"unknown document format {fmt!r}")


def read_events_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Events from JSON-lines files: every line is validated by the wire
    rules and only valid events are returned, in the raw table's columns."""
    valid, _ = split_invalid_events(parse_events(read_lines(spark, path)))
    return valid


def read_files_changed_since(spark: SparkSession, path: str, schema: StructType, since: str,
                             fmt: str = "parquet") -> DataFrame:
    """Batch read of the files of a folder modified after ``since`` (an ISO
    time, e.g. '2026-03-09T00:00:00'). This catches files rewritten in
    place, which a file stream does not pick up again; new files are better
    read once each with streaming.ingest.process_new_files."""
    ensure_utc(spark)
    return spark.read.schema(schema).option("modifiedAfter", since).format(fmt).load(path)
