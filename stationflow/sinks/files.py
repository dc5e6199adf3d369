"""File outputs: CSV hand-offs, debug text lines, Parquet, JSON and text
documents, and Avro predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationflow.operators.ingest import debug_line
from stationflow.schemas import PREDICTION_AVRO_SCHEMA

# Spark's built-in Avro source, by short name and by class name (the short
# name needs the Avro module registered; the class name works whenever the
# jar is present).
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line: fields holding commas, quotes or line breaks
    are quoted, quotes are doubled, blanks are kept."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_debug_lines(df: DataFrame, path: str) -> None:
    """Plain comma-joined lines, columns in sorted name order, nulls as None."""
    df.select(debug_line(df).alias("value")).write.mode("overwrite").text(path)


def write_documents(df: DataFrame, path: str, fmt: str = "json") -> None:
    """JSON lines (one object per row) or plain text (one ``value`` per line)."""
    if fmt == "json":
        df.write.mode("overwrite").json(path)
    elif fmt == "text":
        df.write.mode("overwrite").text(path)
    else:
        raise ValueError(f"unknown document format {fmt!r}")


def write_avro(df: DataFrame, path: str, schema_json: str, partition_by: tuple[str, ...] = ()) -> None:
    """Snappy Avro under a declared record schema, optionally partitioned."""
    last_error = None
    for fmt in AVRO_FORMATS:
        writer = df.write.mode("overwrite").format(fmt).option("avroSchema", schema_json).option(
            "compression", "snappy"
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(path)
            return
        except Exception as exc:
            if "Failed to find data source" not in str(exc):
                raise
            last_error = exc
    raise RuntimeError("the Avro data source is not on the classpath") from last_error


def read_avro(spark, path: str) -> DataFrame:
    last_error = None
    for fmt in AVRO_FORMATS:
        try:
            return spark.read.format(fmt).load(path)
        except Exception as exc:
            if "Failed to find data source" not in str(exc):
                raise
            last_error = exc
    raise RuntimeError("the Avro data source is not on the classpath") from last_error


def write_predictions(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Forecast rows (station_id, net_change, prediction_time, plus any
    partition columns) as snappy Avro under the required record schema."""
    write_avro(df, path, PREDICTION_AVRO_SCHEMA, partition_by)
