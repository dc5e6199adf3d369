"""Streaming ingestion of JSON event messages into the raw event table.

Messages arrive as files in a landing folder (any broker source that yields a
``value`` column can replace the file source). Valid events and rejected
messages are appended to one table, partitioned by outcome and day, by a file
sink whose commit log and checkpoint make every message land exactly once
across stops and restarts. ``availableNow`` drains what is waiting and
then stops.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StringType, StructField, StructType

from stationflow.operators.ingest import parse_events
from stationflow.schemas import MESSAGE, RAW_EVENT, RAW_EVENT_COLUMNS
from stationflow.session import ensure_utc

log = logging.getLogger("stationflow.streaming")

INGESTED = "ingested_messages"


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of messages (msg_id, publish_ts, value) from a folder."""
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


class _BatchLog(StreamingQueryListener):
    """Logs the rows of every micro-batch of one query, and leaves with it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.run = spark, name, None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.name == self.name and (seen := progress.observedMetrics.get(INGESTED)) is not None:
            log.info("batch %d: %d events appended, %d messages quarantined", progress.batchId, seen["valid"], seen["rejected"])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.spark.streams.removeListener(self)


def ingest_events(spark: SparkSession, source: str, table_path: str, checkpoint: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, drain: bool = True):
    """Start (or resume) the ingestion stream.

    Each message is read and parsed once. Events and rejected messages go to one
    table, partitioned by outcome and day; see read_ingested_events and
    read_quarantine. With ``drain`` the query processes everything waiting,
    commits, and stops; otherwise it keeps running and is returned for the
    caller to manage.
    """
    parsed = parse_events(read_message_stream(spark, source, fmt, max_files_per_trigger), counts=INGESTED)
    rejected = F.col("reject_reason").isNotNull()
    rows = parsed.select(
        *RAW_EVENT_COLUMNS, *[F.when(rejected, F.col(c)).alias(c) for c in MESSAGE.fieldNames()], "reject_reason",
        F.when(rejected, "rejected").otherwise("valid").alias("outcome"))
    name = f"ingest-{uuid.uuid4().hex[:8]}"
    spark.streams.addListener(_BatchLog(spark, name))
    writer = (
        rows.writeStream.format("parquet").queryName(name).outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy("outcome", "event_date")
    )
    if drain:
        writer = writer.trigger(availableNow=True)
    query = writer.start(table_path)
    if drain:
        query.awaitTermination()
    return query


def replay_quarantine(spark: SparkSession, table_path: str, replayed_path: str, checkpoint: str) -> None:
    """Check an ingestion table's quarantined messages again, now with old forms of times and numbers allowed.

    The outcome goes to a table of its own, laid out like the first: recovered events by day, and what is
    still invalid with its reason. The quarantine is read as a stream, so each of its rows is replayed once,
    also when a run stops midway, and rows that are quarantined later are taken up by the next run.
    """
    ensure_utc(spark)
    rejected = spark.readStream.schema(_table_schema()).parquet(table_path).where("outcome = 'rejected'").select(*MESSAGE.fieldNames())
    parsed = parse_events(rejected, old_forms=True)
    outcome = F.when(F.col("reject_reason").isNull(), "valid").otherwise("rejected")
    rows = parsed.select(*RAW_EVENT_COLUMNS, *MESSAGE.fieldNames(), "reject_reason", outcome.alias("outcome"))
    rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).partitionBy(
        "outcome", "event_date").trigger(availableNow=True).start(replayed_path).awaitTermination()


def read_recovered_events(spark: SparkSession, replayed_path: str) -> DataFrame:
    """The events that replays recovered, each with its message's id."""
    return _ingested(spark, replayed_path, "valid").select("msg_id", *RAW_EVENT_COLUMNS)


def _table_schema() -> StructType:
    return StructType([*RAW_EVENT.fields, *MESSAGE.fields, StructField("reject_reason", StringType()), StructField("outcome", StringType())])


def _ingested(spark: SparkSession, table_path: str, outcome: str) -> DataFrame:
    """Rows of one outcome, read from the table's root so that the sink's log of finished files counts."""
    return spark.read.schema(_table_schema()).parquet(table_path).where(F.col("outcome") == outcome)


def read_ingested_events(spark: SparkSession, table_path: str) -> DataFrame:
    """The valid events of an ingestion stream's table."""
    return _ingested(spark, table_path, "valid").select(*RAW_EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The messages that ingestion rejected, with the first reason."""
    return _ingested(spark, table_path, "rejected").select(*MESSAGE.fieldNames(), "reject_reason")


def process_new_files(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      fmt: str = "parquet") -> None:
    """Copy files that appeared in a landing folder since the last run into
    an output table, each file once. The checkpoint remembers processed
    files; the run stops when nothing new is waiting."""
    ensure_utc(spark)
    stream = spark.readStream.schema(MESSAGE).format(fmt).load(landing)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    q.awaitTermination()
