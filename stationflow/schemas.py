"""Declared schemas of the tables and records the library reads and writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One broker message: the UTF-8 JSON text of an event.
MESSAGE = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("publish_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)

# A pushed delivery: base64 of a message.
ENVELOPE = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_ts", TimestampType()),
        StructField("data", StringType()),
    ]
)

# The raw event table, partitioned by event_date.
RAW_EVENT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("station_id", StringType()),
        StructField("city_id", StringType()),
        StructField("ts_iso", TimestampType()),
        StructField("kind", StringType()),
        StructField("delta", LongType()),
        StructField("event_date", DateType()),
    ]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT.fields]

# The tall feature table, keyed by FEATURE_KEY and partitioned by event_date.
FEATURE = StructType(
    [
        StructField("city_id", StringType()),
        StructField("station_id", StringType()),
        StructField("feature_name", StringType()),
        StructField("window_len", StringType()),
        StructField("value", DoubleType()),
        StructField("as_of", TimestampType()),
        StructField("event_date", DateType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE.fields]
FEATURE_KEY = ["station_id", "feature_name", "window_len", "as_of"]

# Trailing counts as two columns.
WIDE_COUNTS = StructType(
    [
        StructField("station_id", StringType()),
        StructField("pickup_count", LongType()),
        StructField("dropoff_count", LongType()),
        StructField("computed_at", TimestampType()),
    ]
)

# The forecast record written as Avro; every field is required.
PREDICTION_AVRO_SCHEMA = """{
  "type": "record",
  "name": "Prediction",
  "fields": [
    {"name": "station_id", "type": "string"},
    {"name": "net_change", "type": "int"},
    {"name": "prediction_time", "type": "string"}
  ]
}"""

# Rows one job hands another as CSV.
HANDOFF = StructType(
    [
        StructField("id", LongType()),
        StructField("label", StringType()),
        StructField("created_at", StringType()),
    ]
)

# A rejected message with the first check it fails.
QUARANTINE = StructType(MESSAGE.fields + [StructField("reject_reason", StringType())])

__all__ = [
    "ENVELOPE",
    "FEATURE",
    "FEATURE_COLUMNS",
    "FEATURE_KEY",
    "HANDOFF",
    "MESSAGE",
    "PREDICTION_AVRO_SCHEMA",
    "QUARANTINE",
    "RAW_EVENT",
    "RAW_EVENT_COLUMNS",
    "WIDE_COUNTS",
]
