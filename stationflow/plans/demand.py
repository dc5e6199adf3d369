"""Forecast of every station's pickups and dropoffs per hour of the next shift.

A station's rate is shrunk towards the mean of its city by empirical Bayes: the less the
stations of a city differ beyond chance, the more they share. The rate then follows the
daily profile common to all stations, which in turn counts only as far as the hours of the
day differ by more than the days do among themselves.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.features import slot_counts, ts_literal
from stationflow.session import ensure_utc, fresh_dir, write_text_file
from stationflow.sinks.files import read_avro, write_avro, write_documents

HOUR = dt.timedelta(hours=1)
KINDS = ("p", "d")
DEMAND_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "Demand", "fields": [
        {"name": "trained_at", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "station_id", "type": "string"},
        {"name": "hour_start", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "pickups", "type": "double"},
        {"name": "dropoffs", "type": "double"},
    ]})


def _hour(time: dt.datetime) -> int:
    hour, rest = divmod(time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), HOUR)
    if rest:
        raise ValueError(f"{time} is not a whole hour")
    return hour


def profile(sums: np.ndarray, squares: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Factor of each hour of the day, from its counts' sums and sums of squares over a number of days."""
    days = np.maximum(days, 1)
    means = sums / days
    overall = sums.sum() / days.sum()
    if not overall or days.min() < 2:
        return np.ones(len(sums))
    noise = np.mean((squares - sums * means) / (days - 1) / days)
    signal = max(np.var(means, ddof=1) - noise, 0.0)
    return 1 + signal / (signal + noise if signal + noise > 0 else 1.0) * (means / overall - 1)


def station_rates(hourly: DataFrame, stations: DataFrame, runs: list[int], since: int) -> DataFrame:
    """run, station_id, region, and per kind the plain rate an hour (p_plain, d_plain) and the shrunk one (p_rate, d_rate)."""
    first_run = F.size(F.filter(F.array(*map(F.lit, runs)), lambda r: r <= F.col("slot")))
    parts = hourly.withColumn("from", first_run).where(F.col("from") < len(runs)).groupBy("station_id", "from").agg(*[F.sum(k).alias(k) for k in KINDS])
    counts = parts.withColumn("run", F.explode(F.sequence("from", F.lit(len(runs) - 1)))).groupBy("run", "station_id").agg(*[F.sum(k).alias(k) for k in KINDS])
    counts = counts.join(stations.select("station_id", "city_id", "region"), "station_id", "left").withColumn("city_id", F.coalesce("city_id", F.lit("")))
    cities = counts.groupBy("run", "city_id").agg(*[f(k).alias(f"{k}_{name}") for k in KINDS for name, f in (("mean", F.avg), ("var", F.var_samp))])
    hours = F.array(*[F.lit(float(run - since)) for run in runs])[F.col("run")]

    def shrunk(kind: str):
        mean, var, n = F.col(f"{kind}_mean"), F.col(f"{kind}_var"), F.col(kind)
        own = F.when(var > 0, F.greatest(var - mean, F.lit(0.0)) / var).otherwise(1.0)
        return (mean + own * (n - mean)) / hours

    return counts.join(cities, ["run", "city_id"]).select(
        "run", "station_id", "region", *[(F.col(k) / hours).alias(f"{k}_plain") for k in KINDS], *[shrunk(k).alias(f"{k}_rate") for k in KINDS])


def daily_profiles(hourly: DataFrame, runs: list[int], since: int) -> list[tuple]:
    """(run, hour of day, factor for pickups, factor for dropoffs), from the hours before each run."""
    rows = hourly.groupBy("slot").agg(*[F.sum(k).alias(k) for k in KINDS]).withColumn("run", F.explode(F.array(*map(F.lit, range(len(runs))))))
    rows = rows.where(F.col("slot") < F.array(*map(F.lit, runs))[F.col("run")])
    rows = rows.groupBy("run", (F.col("slot") % 24).cast("int").alias("hour")).agg(
        *[f.alias(f"{k}{name}") for k in KINDS for name, f in (("", F.sum(k)), ("2", F.sum(F.col(k).cast("double") * F.col(k))))])
    found = rows.toPandas().set_index(["run", "hour"])  # 24 rows a run
    out = []
    for number, run in enumerate(runs):
        days = np.bincount(np.arange(since, run) % 24, minlength=24)
        of_run = found.reindex(pd.MultiIndex.from_product([[number], range(24)])).fillna(0.0)
        factors = [profile(of_run[k].to_numpy(float), of_run[f"{k}2"].to_numpy(float), days) for k in KINDS]
        out += [(number, hour, *map(float, pair)) for hour, pair in enumerate(zip(*factors))]
    return out


def forecast_station_demand(spark: SparkSession, events: DataFrame, stations: DataFrame, root: str, trained_at: list[dt.datetime],
                            since: dt.datetime, lead: int = 2, hours: int = 6, env: str = "dev") -> DataFrame:
    """Forecasts of ``hours`` hours that begin ``lead`` hours after each training, from the events before it.

    Written as Avro by region and date; each date's squared errors, next to those of the plain mean rate,
    as JSON; the newest model with its metadata replaces the one before.
    """
    ensure_utc(spark)
    runs, start = [_hour(t) for t in trained_at], _hour(since)
    if runs != sorted(set(runs)) or runs[0] <= start:
        raise ValueError("training times must rise, after the start of the history")
    staged = fresh_dir(spark, "demand")
    slot_counts(events.where(F.col("ts_iso") >= ts_literal(since)), "1h").groupBy("station_id", "slot").agg(
        *[F.sum(k).alias(k) for k in KINDS]).write.parquet(staged)
    hourly = spark.read.parquet(staged)

    profiles = spark.createDataFrame(daily_profiles(hourly, runs, start), "run int, hour int, p_factor double, d_factor double")
    rates = station_rates(hourly, stations, runs, start)
    first = F.array(*map(F.lit, runs))[F.col("run")] + lead
    ahead = rates.withColumn("slot", F.explode(F.sequence(first, first + hours - 1))).withColumn("hour", (F.col("slot") % 24).cast("int"))
    forecasts = ahead.join(F.broadcast(profiles), ["run", "hour"]).select(
        F.timestamp_seconds((first - lead) * 3600).alias("trained_at"), "station_id", F.timestamp_seconds(F.col("slot") * 3600).alias("hour_start"),
        (F.col("p_rate") * F.col("p_factor")).alias("pickups"), (F.col("d_rate") * F.col("d_factor")).alias("dropoffs"),
        "region", F.to_date(F.timestamp_seconds(F.col("slot") * 3600)).alias("date"), "slot", "p_plain", "d_plain")
    forecasts.write.parquet(f"{staged}-forecasts")
    forecasts = spark.read.parquet(f"{staged}-forecasts")

    write_avro(forecasts.drop("slot", "p_plain", "d_plain"), f"{root}/forecasts", DEMAND_AVRO_SCHEMA, ("region", "date"))
    happened = forecasts.join(hourly, ["station_id", "slot"], "left").fillna(0, ["p", "d"])
    errors = [F.sum(F.pow(F.col(a) - F.col("p"), 2) + F.pow(F.col(b) - F.col("d"), 2)).alias(name)
              for name, a, b in (("squared_error", "pickups", "dropoffs"), ("squared_error_plain", "p_plain", "d_plain"))]
    write_documents(happened.groupBy("date").agg(F.count("*").alias("n"), *errors), f"{root}/errors")

    model = f"{root}/models/{env}/demand"
    rates.where(F.col("run") == len(runs) - 1).drop("run").write.mode("overwrite").parquet(f"{model}/rates")
    profiles.where(F.col("run") == len(runs) - 1).drop("run").write.mode("overwrite").parquet(f"{model}/profile")
    newest = trained_at[-1]
    write_text_file(spark, f"{model}/metadata.json", json.dumps({
        "env": env, "trained_at": newest.strftime("%Y-%m-%dT%H:%M:%SZ"), "validation_date": newest.date().isoformat()}))
    return read_avro(spark, f"{root}/forecasts").select("trained_at", "station_id", "hour_start", "pickups", "dropoffs")
