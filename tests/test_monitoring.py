"""Monitoring reports against plain-Python versions, over the given tables."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from stationflow import queries
from stationflow.operators.monitoring import message_schema_report
from stationflow.schemas import MESSAGE
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silence_alarms_within_the_allowed_error(spark, sf):
    times = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir(sf)}/ride_events.parquet").select("station_id", "ts_iso").collect():
        times[r.station_id].add(r.ts_iso)
    newest = max(map(max, times.values()))
    gaps = defaultdict(list)
    for station, at in times.items():
        at = sorted(at | {newest})
        for a, b in zip(at, at[1:]):
            gaps[station, b.date()].append((b - a) // dt.timedelta(microseconds=1))
    want = {}
    for (station, day), today in gaps.items():
        before = sorted(g for back in range(1, 8) for g in gaps.get((station, day - dt.timedelta(days=back)), []))
        if before:
            m = len(before) - 1
            want[station, day] = today, before[math.floor(0.985 * m)], before[math.ceil(0.995 * m)]
    rows = queries.sensor_silence_alarms(spark, data_dir(sf)).collect()
    assert len(rows) == len(want) and {(r.station_id, r.day) for r in rows} == set(want)
    for r in rows:
        today, low, high = want[r.station_id, r.day]
        assert r.n_gaps == len(today) and low <= r.usual_gap_us <= high
        assert r.n_alarms == sum(g > 2 * r.usual_gap_us for g in today)


class Decimal(float):
    pass


def json_type(value):
    kinds = {str: "string", bool: "boolean", int: "integer", Decimal: "decimal", type(None): "null", dict: "object", list: "array"}
    return kinds[type(value)]


def expected_schema(messages):
    seen = {}
    for m in messages:
        try:
            doc = json.loads(m.value, parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(doc, dict):
            seen[m.msg_id] = m.publish_ts.date(), doc
    counts, first = Counter(), {}
    for day, doc in seen.values():
        for field, value in doc.items():
            counts[day, field, json_type(value)] += 1
            first[field, json_type(value)] = min(day, first.get((field, json_type(value)), day))
    known = {"event_id", "station_id", "city_id", "ts_iso", "kind", "delta", "event_date"}
    return {(day, field, kind, n, field in known, first[field, kind] == day) for (day, field, kind), n in counts.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_schema_report(spark, sf):
    messages = spark.read.parquet(f"{data_dir(sf)}/event_messages.parquet").collect()
    rows = [tuple(r) for r in queries.message_schema_report(spark, data_dir(sf)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_schema(messages)


def test_schema_report_of_odd_messages(spark):
    texts = ['{"a": 2.0, "A": 2, "b.c": 1e3, "": null}', '{"a": 12345678901234567890, "n": -0.5}', "[1]", "{", '{"a": {"x": 1}, "n": []} {}',
             '{"a": "2", "n": true, "long": 123456789012345678901234567890123456789012345}', "7", "", "{}"]
    at = dt.datetime(2026, 3, 2, 23, 59)  # made-up messages
    df = spark.createDataFrame([(i, at + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)], MESSAGE)
    assert {tuple(r) for r in message_schema_report(df.union(df)).collect()} == expected_schema(df.collect())
