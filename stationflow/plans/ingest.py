"""Batch ingestion and file hand-off jobs."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.features import station_features
from stationflow.operators.ingest import decode_envelope, parse_events, split_invalid_events
from stationflow.operators.store import profile_dataset
from stationflow.schemas import FEATURE, HANDOFF, RAW_EVENT
from stationflow.session import ensure_utc
from stationflow.sinks.files import write_csv, write_debug_lines
from stationflow.sinks.tables import append_raw_events
from stationflow.sources.files import read_csv, read_documents, read_lines

log = logging.getLogger("stationflow.ingest")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event table with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(RAW_EVENT).parquet(path)


def validate_envelopes(envelopes: DataFrame, counts: Observation | str | None = None) -> DataFrame:
    """Envelopes with the event columns and ``reject_reason``: 'bad_base64',
    'bad_utf8', or the first failing message check; null when valid."""
    decoded = decode_envelope(envelopes)
    return parse_events(decoded, col="text", counts=counts).withColumn(
        "reject_reason", F.coalesce(F.col("reason"), F.col("reject_reason"))
    ).drop("reason", "text")


def ingest_envelopes(spark: SparkSession, envelopes: DataFrame, table_path: str,
                     quarantine_path: str) -> DataFrame:
    """Decode pushed base64 envelopes, validate the events inside, append the
    valid ones to the raw table and quarantine the rest with a reason.

    A bad envelope is a row in the quarantine, never an error: decoding and
    validation are null-safe expressions. The decoded frame feeds both writes,
    so it is persisted (a lost block is recomputed from its lineage).
    Returns (appended, quarantined) counts.
    """
    ensure_utc(spark)
    parsed = validate_envelopes(envelopes, Observation("envelopes")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_invalid_events(parsed)
        append_raw_events(valid, table_path)
        rejected.write.mode("append").parquet(quarantine_path)
        counts = parsed.agg(
            F.count_if(F.col("reject_reason").isNull()).alias("appended"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("quarantined"),
        )
        row = counts.first()
        log.info("envelopes: %d events appended, %d quarantined", row.appended, row.quarantined)
        return counts
    finally:
        parsed.unpersist()


def debug_event_lines(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Write events as debug lines into a folder and return the lines read back."""
    write_debug_lines(events, folder)
    return read_lines(spark, folder).withColumnRenamed("value", "line")


def csv_handoff(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Producer writes CSV with a header; the consumer reads it only once the
    producer's _SUCCESS marker is there, and logs the shape it received."""
    write_csv(rows, folder)
    back = read_csv(spark, folder, schema=HANDOFF, require_success=True)
    shape = profile_dataset(back).first()
    log.info("hand-off %s: %d rows, %d columns (%s)", folder, shape.n_rows, shape.n_columns, shape.columns)
    return back


def features_from_jsonl(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Local test run: read JSON-lines events, skip invalid lines, compute the
    tumbling features, write them as JSON lines and return them read back.
    The number of lines read is logged from an observation of the same scan."""
    seen = Observation("lines")
    valid, _ = split_invalid_events(parse_events(read_lines(spark, path), counts=seen))
    station_features(valid).write.mode("overwrite").json(output)
    try:
        n = seen.get
    except Py4JJavaError:
        n = {}  # no file was read, so nothing was observed
    log.info("read %d event lines from %s (%d valid)", n.get("valid", 0) + n.get("rejected", 0), path, n.get("valid", 0))
    return spark.read.schema(FEATURE).json(output)


def read_reply_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per '<reply_id>.json' document of a folder: the id from the
    file name, the whole text, and its length in characters."""
    docs = read_documents(spark, f"{folder.rstrip('/')}/*.json", fmt="text")
    return docs.select(
        F.regexp_extract("file_name", r"^(\d+)\.json$", 1).cast("bigint").alias("reply_id"),
        F.col("content"),
        F.char_length("content").cast("int").alias("n_chars"),
    )
