"""Nightly forecast job: train on event history, forecast each station's
integer net bike change for the next hours, save the model and write the
forecast as Avro partitioned by region and date."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.forecast import usual_net_change, window_history
from stationflow.session import ensure_utc, write_text_file
from stationflow.sinks.files import read_avro, write_predictions

log = logging.getLogger("stationflow.forecast")


def forecast_net_change(spark: SparkSession, events: DataFrame, stations: DataFrame, root: str,
                        as_of: dt.datetime, horizon: str = "3h", env: str = "dev", least_days: int = 3) -> DataFrame:
    """Forecast dropoffs minus pickups per station in [as_of, as_of + horizon).

    A station's model is its mean net change at this time of day over the whole
    history. Each past day is forecast in the same way from the days before it.
    A region uses the model only if its error on those days is lower than that
    of forecasting 0 by more than one standard error; else it forecasts 0.
    Only events before as_of are read. The forecast is written as snappy Avro
    under a required record schema, partitioned by region and date, in a
    folder named for the run's minute, and returned as read back.
    """
    ensure_utc(spark)
    model_dir = f"{root.rstrip('/')}/models/{env}/net_change"
    history = window_history(events, as_of, horizon)
    history.write.mode("overwrite").parquet(f"{model_dir}/history")
    history = spark.read.parquet(f"{model_dir}/history").join(stations.select("station_id", "region"), "station_id", "left")

    tried = usual_net_change(history, least_days).where("usual IS NOT NULL")
    by_day = tried.groupBy("region", "days_back").agg(
        F.sum(F.abs(F.col("net") - F.round("usual"))).alias("model"), F.sum(F.abs("net")).alias("zero"), F.count("*").alias("n"))
    gain = F.col("zero") - F.col("model")
    regions = by_day.groupBy("region").agg(
        F.sum("model").alias("model"), F.sum("zero").alias("zero"), F.sum("n").alias("n"),
        (F.avg(gain) > F.coalesce(F.stddev(gain), F.lit(0.0)) / F.sqrt(F.count("*"))).alias("use_model")).collect()
    chosen = [r.region for r in regions if r.use_model]

    model = history.groupBy("station_id", "region").agg(F.avg("net").alias("usual"))
    model = model.withColumn("use_model", F.coalesce("region", F.lit("")).isin([r or "" for r in chosen]))
    model.write.mode("overwrite").parquet(f"{model_dir}/model")
    count = sum(r.n for r in regions) or 1
    meta = {
        "env": env,
        "trained_at": as_of.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "validation_date": (as_of - dt.timedelta(days=1)).date().isoformat(),
        "validation_mae": {"model": sum(r.model if r.use_model else r.zero for r in regions) / count, "zero": sum(r.zero for r in regions) / count},
        "regions_with_model": sorted(r or "" for r in chosen),
        "horizon": horizon,
    }
    write_text_file(spark, f"{model_dir}/metadata.json", json.dumps(meta))
    log.info("net change model %s", meta)

    stored = spark.read.parquet(f"{model_dir}/model")
    prediction_time = as_of.strftime("%Y-%m-%dT%H:%M:%SZ")
    forecast = stored.select(
        "station_id",
        F.when(F.col("use_model"), F.round("usual")).otherwise(0).cast("int").alias("net_change"),
        F.lit(prediction_time).alias("prediction_time"),
        F.col("region"),
        F.lit(as_of.date().isoformat()).alias("dt"),
    )
    out = f"{root.rstrip('/')}/predictions/{as_of.strftime('%Y%m%d%H%M')}"
    write_predictions(forecast, out, partition_by=("region", "dt"))
    return read_avro(spark, out)
