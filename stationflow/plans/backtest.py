"""Replay of the nightly forecast: one model per city and midnight, held
against what happened."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.features import slot_counts
from stationflow.sinks.files import write_documents

HOUR = 3_600_000_000
INPUTS, HORIZON = 5, 3


def hourly_samples(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and whole hour with an event in the five hours before it:
    pickups and dropoffs in those hours, and the net change in the three after."""
    slots = slot_counts(events, "1h").groupBy("station_id", "slot").agg(F.sum("p").alias("p"), F.sum("d").alias("d"))
    before = slots.select("station_id", "p", "d", F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + INPUTS)).alias("hour"))
    before = before.groupBy("station_id", "hour").agg(F.sum("p").alias("pickups"), F.sum("d").alias("dropoffs"))
    after = slots.select("station_id", (F.col("d") - F.col("p")).alias("net"), F.explode(F.sequence(F.col("slot") - HORIZON + 1, F.col("slot"))).alias("hour"))
    after = after.groupBy("station_id", "hour").agg(F.sum("net").alias("net"))
    samples = before.join(after, ["station_id", "hour"], "left").withColumn("net", F.coalesce("net", F.lit(0)))
    return samples.join(stations.select("station_id", "city_id"), "station_id", "left")


def _fit(batches):
    """Solve each row's normal equations; NaN where they have no unique solution."""
    for frame in batches:
        sums = np.array(frame["sums"].tolist(), dtype=float).reshape(-1, 4, 4)
        left, right = sums[:, :3, :3], sums[:, :3, 3:]
        scale = np.sqrt(np.maximum(np.diagonal(left, axis1=1, axis2=2), 1))
        scaled = left / scale[:, :, None] / scale[:, None, :]
        ok = np.linalg.matrix_rank(scaled, tol=1e-10) == 3
        beta = np.full((len(frame), 3), np.nan)
        beta[ok] = np.linalg.solve(scaled[ok], right[ok] / scale[ok][:, :, None])[:, :, 0] / scale[ok]
        yield pd.DataFrame({"city_id": frame["city_id"], "midnight": frame["midnight"], "n_train": frame["n_train"],
                            "intercept": beta[:, 0], "by_pickup": beta[:, 1], "by_dropoff": beta[:, 2]})


def backtest_city_forecasts(events: DataFrame, stations: DataFrame, root: str) -> DataFrame:
    """Mean absolute error of each night's city model and of forecasting 0.

    Every city's training sums are taken once per day and added up along the
    days, so a night's fit does not read the history again. Forecasts are
    written by city and date, and each date's errors as JSON, under ``root``.
    """
    spark = events.sparkSession
    hourly_samples(events, stations).write.parquet(f"{root}/samples")
    samples = spark.read.parquet(f"{root}/samples")
    last = events.agg(F.max(F.unix_micros("ts_iso"))).first()[0] or 0
    night = samples.where((F.col("hour") % 24 == 0) & ((F.col("hour") + HORIZON) * HOUR <= last)).withColumn("midnight", F.col("hour"))

    columns = [F.lit(1), F.col("pickups"), F.col("dropoffs"), F.col("net")]
    # A sample can be learnt from at the first midnight after its last hour.
    known_at = F.ceil((F.col("hour") + HORIZON) / 24) * 24
    daily = samples.groupBy("city_id", known_at.alias("midnight")).agg(
        *[F.sum(a * b).cast("double").alias(f"s{i}{j}") for i, a in enumerate(columns) for j, b in enumerate(columns)])
    nights = night.select("city_id", "midnight").distinct()
    daily = daily.unionByName(nights, allowMissingColumns=True)
    names = [f"s{i}{j}" for i in range(4) for j in range(4)]
    so_far = Window.partitionBy("city_id").orderBy("midnight").rangeBetween(Window.unboundedPreceding, 0)
    sums = F.array(*[F.coalesce(F.sum(n).over(so_far), F.lit(0.0)) for n in names])
    fits = daily.select("city_id", "midnight", sums.alias("sums")).distinct().withColumn("n_train", F.col("sums")[0].cast("long"))
    city = samples.schema["city_id"].dataType.simpleString()
    fits = fits.mapInPandas(_fit, f"city_id {city}, midnight long, n_train long, intercept double, by_pickup double, by_dropoff double")

    same = night["city_id"].eqNullSafe(fits["city_id"]) & (night["midnight"] == fits["midnight"])
    forecast = F.col("intercept") + F.col("by_pickup") * F.col("pickups") + F.col("by_dropoff") * F.col("dropoffs")
    scored = night.join(fits, same).select(
        F.to_date(F.timestamp_micros(night["midnight"] * HOUR)).alias("forecast_date"), night["city_id"], "station_id", "net", "n_train",
        F.when(~F.isnan("intercept"), forecast).alias("forecast"))
    scored.write.partitionBy("city_id", "forecast_date").parquet(f"{root}/forecasts")
    errors = scored.groupBy("forecast_date", "city_id").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_stations"),
        F.avg(F.abs(F.col("net") - F.col("forecast"))).alias("mae_model"), F.avg(F.abs("net")).cast("double").alias("mae_zero"))
    write_documents(errors, f"{root}/metrics")
    schema = "forecast_date date, city_id string, n_train long, n_stations long, mae_model double, mae_zero double"
    return spark.read.schema(schema).json(f"{root}/metrics")
