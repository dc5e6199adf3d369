"""The daily job that flags busy stations and keeps the sketches it needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import busy
from stationflow.session import ensure_utc

COUNTS = "station_id string, n_events bigint, day date"
SKETCHES = "sketch binary, day date"


def flag_busy_stations(spark: SparkSession, events: DataFrame, store: str, first: dt.date, last: dt.date,
                       quantile: float = 0.9, history_days: int = 7) -> DataFrame:
    """Flag the stations of the days from first to last; see busy_station_days.

    Only these days' events are read. Their counts and sketches go to the folder
    ``store``, each day in its own partition, and the days before come from there.
    Running days again, say after late events, replaces them; a day that no longer
    has any event keeps what it had.
    """
    ensure_utc(spark)
    start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last + dt.timedelta(days=1)))
    new = events.where((F.col("ts_iso") >= F.lit(start)) & (F.col("ts_iso") < F.lit(end)))

    def replace_days(table: DataFrame, name: str, schema: str) -> DataFrame:
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{store}/{name}")
        return spark.read.schema(schema).parquet(f"{store}/{name}")

    counts = replace_days(busy.station_day_counts(new), "counts", COUNTS).where(F.col("day").between(first, last))
    sketches = replace_days(busy.daily_sketches(counts), "sketches", SKETCHES)
    recent = sketches.where(F.col("day").between(first - dt.timedelta(days=history_days), last))
    return busy.busy_station_days(counts, recent, quantile, history_days)
