"""Rebalancing lists and the forecast replay, against plain Python."""

import collections
import datetime as dt

import numpy as np
import pytest

from stationflow import queries
from tests.conftest import data_dir

SIGN = {"dropoff": 1, "pickup": -1}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bike_moves_serve_each_city(spark, sf):
    root = data_dir(sf)
    cities = {r.station_id: r.city_id for r in spark.read.parquet(f"{root}/stations.parquet").collect()}
    gains = collections.Counter()
    for r in spark.read.parquet(f"{root}/ride_events.parquet").collect():
        gains[r.ts_iso.date(), r.station_id] += SIGN.get(r.kind, 0)
    left, rows, moved = dict(gains), collections.Counter(), collections.Counter()
    for r in queries.plan_bike_moves(spark, root).collect():
        assert r.bikes >= 1 and cities[r.from_station] == cities[r.to_station] == r.city_id
        left[r.move_date, r.from_station] -= r.bikes
        left[r.move_date, r.to_station] += r.bikes
        rows[r.move_date, r.city_id] += 1
        moved[r.move_date, r.city_id] += r.bikes
    assert all(0 <= left[k] <= g or g <= left[k] <= 0 for k, g in gains.items())
    by_city = collections.defaultdict(list)
    for (day, station), g in gains.items():
        if station in cities and g:
            by_city[day, cities[station]].append(g)
    for k, g in by_city.items():
        assert moved[k] == min(sum(x for x in g if x > 0), -sum(x for x in g if x < 0)) and rows[k] < len(g)


def test_replayed_forecasts_match_plain_fits(spark, sf001):
    cities = {r.station_id: r.city_id for r in spark.read.parquet(f"{sf001}/stations.parquet").collect()}
    hour, counts, last = dt.timedelta(hours=1), collections.defaultdict(lambda: [0, 0]), dt.datetime.min
    for r in spark.read.parquet(f"{sf001}/ride_events.parquet").collect():
        at = counts[r.station_id, r.ts_iso.replace(minute=0, second=0, microsecond=0)]
        last = max(last, r.ts_iso)
        if r.kind in SIGN:
            at[r.kind == "dropoff"] += 1
    samples = collections.defaultdict(list)
    for s, t in {(s, t + k * hour) for s, t in counts for k in range(1, 6)}:
        x = np.sum([counts.get((s, t - k * hour), (0, 0)) for k in range(1, 6)], axis=0)
        y = sum(d - p for p, d in (counts.get((s, t + k * hour), (0, 0)) for k in range(3)))
        samples[cities.get(s)].append((t, 1, *x, y))
    want = {}
    for city, rows in samples.items():
        for m in {r[0] for r in rows if r[0].hour == 0 and r[0] + 3 * hour <= last}:
            train = np.array([r[1:] for r in rows if r[0] + 3 * hour <= m], dtype=float).reshape(-1, 4)
            tried = np.array([r[1:] for r in rows if r[0] == m], dtype=float)
            beta, _, rank, _ = np.linalg.lstsq(train[:, :3], train[:, 3], rcond=None) if len(train) else (None, None, 0, None)
            mae = np.abs(tried[:, 3] - tried[:, :3] @ beta).mean() if rank == 3 else None
            want[m.date(), city] = (len(train), len(tried), mae, np.abs(tried[:, 3]).mean())
    got = {(r.forecast_date, r.city_id): tuple(r)[2:] for r in queries.backtest_city_forecasts(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k] == pytest.approx(row, rel=1e-6), k
