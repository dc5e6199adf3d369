"""Batch readers for Parquet tables and the day-partitioned raw event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table ``<root>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet dataset (a file or a folder of files)."""
    ensure_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_event_day(spark: SparkSession, path: str, run_date: dt.date | str) -> DataFrame:
    """One day's partition of the raw event table. The predicate is on the
    partition column, so only that folder is listed and read."""
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return read_parquet(spark, path).where(F.col("event_date") == F.lit(day))
