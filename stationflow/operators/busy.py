"""Busy stations, judged by quantile sketches of each day's event counts.

A day's counts of all stations are kept as one small KLL sketch. Sketches of any
days can be merged, so a quantile over the past week needs neither that week's
events nor its counts again, and a new day adds one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_day_counts(events: DataFrame) -> DataFrame:
    """Events per station and UTC day of the event time: day, station_id, n_events."""
    return events.groupBy(F.to_date("ts_iso").alias("day"), "station_id").agg(F.count("*").alias("n_events"))


def daily_sketches(counts: DataFrame, k: int = 1000) -> DataFrame:
    """One KLL sketch of the stations' counts per day: day, sketch.

    Ranks read from a sketch, or from several merged, are off by about 2.3 / k at
    most in 99 of 100 cases; up to k counts are kept exactly.
    """
    return counts.groupBy("day").agg(F.kll_sketch_agg_bigint("n_events", F.lit(k)).alias("sketch"))


def busy_station_days(counts: DataFrame, sketches: DataFrame, quantile: float = 0.9, history_days: int = 7) -> DataFrame:
    """Every station's days with whether it was busy: day, station_id, n_events, threshold, is_busy.

    The threshold is the smallest count that reaches the quantile among all
    stations' days in the ``history_days`` before; the day itself isn't part of it.
    A day without any history has a null threshold and is_busy.
    """
    ahead = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", history_days)))
    week = sketches.select(ahead.alias("day"), "sketch").groupBy("day").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    threshold = F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
    # One row per day of history.
    thresholds = F.broadcast(week.select("day", threshold.alias("threshold")))
    return counts.join(thresholds, "day", "left").select(
        "day", "station_id", "n_events", "threshold", (F.col("n_events") >= F.col("threshold")).alias("is_busy"))
