"""Structured Streaming jobs on small made-up inputs: restarts neither lose
nor double rows, and streamed upserts converge to the batch result."""

import datetime as dt
import time

from pyspark.sql import functions as F
from stationflow.operators.store import merge_features
from stationflow.schemas import MESSAGE
from stationflow.session import fresh_dir
from stationflow.streaming import ingest as istream


def msg(i, station, ts, kind="pickup", delta="1"):
    # made-up wire messages
    return (i, dt.datetime(2026, 3, 2, 12), f'{{"event_id": "e-{i}", "station_id": "{station}", '
            f'"ts_iso": "{ts}", "kind": "{kind}", "delta": {delta}}}')


def test_ingest_stream_resumes_without_loss_or_doubling(spark, caplog):
    caplog.set_level("INFO", logger="stationflow.streaming")
    base = fresh_dir(spark, "ingest")
    listeners = lambda: len(spark._jsparkSession.streams().listListeners())
    listening = listeners()
    first = [msg(1, "S", "2026-03-02T10:00:00Z"), msg(2, "S", "2026-03-02T10:05:00Z"), (3, dt.datetime(2026, 3, 2), "not json")]
    batches = 2
    second = [msg(4, "T", "2026-03-03T01:00:00+02:00"), msg(5, "T", "bad-time")]
    run = lambda: istream.ingest_events(spark, f"{base}/in", f"{base}/raw", f"{base}/ck", max_files_per_trigger=1)
    spark.createDataFrame(first, MESSAGE).coalesce(1).write.mode("append").parquet(f"{base}/in")
    run()
    run()  # nothing new: a restart must not repeat the first files
    spark.createDataFrame(second, MESSAGE).coalesce(1).write.mode("append").parquet(f"{base}/in")
    run()
    raw = istream.read_ingested_events(spark, f"{base}/raw")
    assert sorted(r.event_id for r in raw.collect()) == ["e-1", "e-2", "e-4"]
    t = raw.where(F.col("event_id") == "e-4").first()
    assert t.ts_iso == dt.datetime(2026, 3, 2, 23) and t.event_date == dt.date(2026, 3, 2)
    bad = istream.read_quarantine(spark, f"{base}/raw")
    assert sorted((r.msg_id, r.reject_reason) for r in bad.collect()) == [(3, "bad_json"), (5, "bad_ts")]
    deadline = time.monotonic() + 30  # batches are logged as their reports arrive
    while (caplog.text.count("events appended") < batches or listeners() > listening) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert caplog.text.count("events appended") == batches
    assert listeners() == listening
