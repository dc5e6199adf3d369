"""Demand forecasts on made-up events with and without a daily pattern."""

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.plans.demand import forecast_station_demand
from stationflow.schemas import RAW_EVENT
from stationflow.session import fresh_dir, read_text_file
from tests.conftest import data_dir

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 2, tzinfo=UTC)
RUNS = [START + dt.timedelta(days=d, hours=h) for d in (7, 8, 9) for h in (4, 10, 16)]


def made_up_events(spark, swing):
    rng = np.random.default_rng(9)
    rows = []
    for station in range(12):
        for hour in range(11 * 24):
            rate = (0.3 + station / 8) * (1 + swing * math.sin(hour % 24 / 24 * 2 * math.pi))
            for kind in ("pickup", "dropoff"):
                rows += [("e", f"S{station}", None, START + dt.timedelta(hours=hour, minutes=float(m)), kind, 1, START.date())
                         for m in rng.uniform(0, 60, rng.poisson(rate))]
    return spark.createDataFrame(rows, RAW_EVENT)


@pytest.mark.parametrize("swing, most", [(0.9, 0.9), (0.0, 1.02)])
def test_error_against_the_plain_mean(spark, swing, most):
    events = made_up_events(spark, swing)
    stations = spark.createDataFrame([(f"S{n}", f"C{n % 3}", "north") for n in range(11)], "station_id string, city_id string, region string")
    root = fresh_dir(spark, "demand-test")
    rows = forecast_station_demand(spark, events, stations, root, RUNS, START)
    errors = spark.read.json(f"{root}/errors").agg(F.sum("squared_error"), F.sum("squared_error_plain")).first()
    assert errors[0] < most * errors[1]
    assert rows.count() == len(RUNS) * 12 * 6 and rows.where("NOT (pickups >= 0 AND dropoffs >= 0)").count() == 0
    assert json.loads(read_text_file(spark, f"{root}/models/dev/demand/metadata.json"))["trained_at"] == "2026-03-11T16:00:00Z"

    cut = RUNS[4]
    before = forecast_station_demand(spark, events.where(F.col("ts_iso") < F.lit(cut)), stations, fresh_dir(spark, "demand-test"), RUNS, START)
    known = F.col("trained_at") <= F.lit(cut)
    assert sorted(map(tuple, before.where(known).collect())) == sorted(map(tuple, rows.where(known).collect()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_given_tables(spark, sf):
    rows = queries.forecast_station_demand(spark, data_dir(sf))
    events = spark.read.parquet(f"{data_dir(sf)}/ride_events.parquet")
    first = events.groupBy("station_id").agg(F.min("ts_iso").alias("first"))
    times = rows.select("trained_at").distinct()
    assert times.count() == 21
    want = times.join(first, F.col("first") < F.col("trained_at")).count() * 6
    assert rows.count() == want == rows.select("trained_at", "station_id", "hour_start").distinct().count()
