"""Readers, the event-time column and small selection operators."""

import datetime as dt
import json
import os
import time

import pytest

from stationflow.operators.ingest import filter_kind, with_event_time
from stationflow.operators.models import select_features
from stationflow.schemas import MESSAGE
from stationflow.session import fresh_dir
from stationflow.sinks.files import write_documents
from stationflow.sources.files import read_documents, read_events_jsonl, read_files_changed_since, read_lines


def test_event_time_from_text_timestamp_and_naive(spark):
    text = spark.createDataFrame([("2025-12-13T12:00:00+02:00",), ("2025-12-13T10:00:00",), ("bad",)], "ts_iso string")
    got = [r.ts_iso for r in with_event_time(text).collect()]
    assert got == [dt.datetime(2025, 12, 13, 10), dt.datetime(2025, 12, 13, 10), None]
    ntz = spark.createDataFrame([(dt.datetime(2025, 12, 13, 23, 45),)], "ts_iso timestamp_ntz")
    r = with_event_time(ntz).first()
    assert r.ts_iso == dt.datetime(2025, 12, 13, 23, 45) and r.event_date == dt.date(2025, 12, 13)
    with pytest.raises(TypeError):
        with_event_time(spark.createDataFrame([(1,)], "ts_iso int"))


def test_filter_kind_is_exact(spark):
    df = spark.createDataFrame([("pickup",), ("Pickup",), ("pickup ",), ("dropoff",)], "kind string")
    assert [r.kind for r in filter_kind(df, "pickup").collect()] == ["pickup"]


def test_jsonl_reader_keeps_valid_events(spark):
    folder = fresh_dir(spark, "jsonl")
    os.makedirs(folder)
    # Three invented events: one whole, one without a station, one with a bad time.
    lines = [
        json.dumps({"kind": "dropoff", "event_id": "harbour/77", "station_id": "QUAY-4", "ts_iso": "2031-07-19T21:48:30+02:00", "delta": 3}),
        json.dumps({"kind": "dropoff", "event_id": "harbour/78", "ts_iso": "2031-07-19T21:50:00+02:00", "delta": 3}),
        json.dumps({"kind": "pickup", "event_id": "mill/5", "station_id": "MILL-1", "ts_iso": "20/07/2031", "delta": "2"}),
    ]
    with open(os.path.join(folder, "events.jsonl"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = read_events_jsonl(spark, folder).collect()
    assert [r.event_id for r in got] == ["harbour/77"]
    assert got[0].ts_iso == dt.datetime(2031, 7, 19, 19, 48, 30) and got[0].delta == 3


def test_carriage_returns_stay_in_their_line(spark):
    folder = fresh_dir(spark, "lines")
    spark.createDataFrame([("one\rtwo",), ("three",)], "value string").write.text(folder)
    assert sorted(r.value for r in read_lines(spark, folder).collect()) == ["one\rtwo", "three"]


def test_changed_files_are_read_again(spark):
    folder = fresh_dir(spark, "changed")
    spark.createDataFrame([(1, dt.datetime(2026, 3, 2), "a")], MESSAGE).write.parquet(f"{folder}/one")
    cut = dt.datetime.now() + dt.timedelta(seconds=2)
    time.sleep(3)
    spark.createDataFrame([(2, dt.datetime(2026, 3, 3), "b")], MESSAGE).write.parquet(f"{folder}/two")
    got = read_files_changed_since(spark, f"{folder}/*", MESSAGE, cut.strftime("%Y-%m-%dT%H:%M:%S"))
    assert [r.msg_id for r in got.collect()] == [2]


def test_whole_documents(spark):
    folder = fresh_dir(spark, "docs")
    os.makedirs(folder)
    with open(os.path.join(folder, "7.json"), "w", encoding="utf-8") as fh:
        fh.write('{"a": 1,\n "b": "Åström"}')
    r = read_documents(spark, folder).first()
    assert r.file_name == "7.json" and r.content == '{"a": 1,\n "b": "Åström"}'


def test_select_features_builds_vectors(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (None, 1.0, 0.0)], "a double, b double, y double")
    rows = select_features(df, ["a", "b"], "y").collect()
    assert list(rows[0].features) == [1.0, 2.0] and rows[0].y == 3.0
    assert rows[1].features[0] != rows[1].features[0]


def test_metrics_as_json_and_text(spark):
    folder = fresh_dir(spark, "metrics")
    write_documents(spark.createDataFrame([("mae", 1.5)], "name string, value double"), f"{folder}/json")
    assert spark.read.json(f"{folder}/json").first().asDict() == {"name": "mae", "value": 1.5}
    write_documents(spark.createDataFrame([("mae 1.5",)], "value string"), f"{folder}/text", "text")
    assert spark.read.text(f"{folder}/text").first().value == "mae 1.5"
    with pytest.raises(ValueError):
        write_documents(spark.range(1), folder, "xml")
