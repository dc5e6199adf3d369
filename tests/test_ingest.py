"""Ingestion against a plain-Python statement of the validation rules."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.operators import ingest
from tests.conftest import data_dir
from tests.rule_checker import decode, validate


def _events_of(rows):
    return collections.Counter(rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_messages_split_like_the_rules(spark, sf):
    root = data_dir(sf)
    msgs = spark.read.parquet(f"{root}/event_messages.parquet")
    parsed = ingest.parse_events(msgs).collect()
    for r in parsed:
        want_event, want_reason = validate(r.value)
        assert r.reject_reason == want_reason, r.value
        if want_event is not None:
            got = (r.event_id, r.station_id, r.city_id, r.ts_iso, r.kind, r.delta, r.event_date)
            assert got == want_event, r.value
    q = queries.quarantine_invalid_messages(spark, root)
    assert q.count() == sum(1 for r in parsed if r.reject_reason is not None)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_envelopes_decode_like_the_rules(spark, sf):
    root = data_dir(sf)
    got = {r.delivery_id: (r.text, r.reason) for r in queries.decode_envelopes(spark, root).collect()}
    env = spark.read.parquet(f"{root}/event_envelopes.parquet").collect()
    assert len(got) == len(env)
    for r in env:
        assert got[r.delivery_id] == decode(r.data), r.data


def test_pushed_envelopes_land_valid_events(spark, sf001):
    env = spark.read.parquet(f"{sf001}/event_envelopes.parquet").collect()
    want = collections.Counter()
    for r in env:
        text, reason = decode(r.data)
        if reason is None:
            event, _ = validate(text)
            if event is not None:
                want[event] += 1
    got = collections.Counter(tuple(r) for r in queries.ingest_pushed_envelopes(spark, sf001).collect())
    assert got == want


def test_replay_round_trips_through_validation(spark, sf001):
    events = spark.read.parquet(f"{sf001}/ride_events.parquet")
    replayed = ingest.parse_events(ingest.encode_events(events))
    assert replayed.where(F.col("reject_reason").isNotNull()).count() == 0
    back = replayed.select("event_id", "station_id", "city_id", "ts_iso", "kind", "delta", "event_date")
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_replay_keeps_fractions_and_nulls(spark):
    rows = [("e-1", "S", None, dt.datetime(2026, 3, 2, 10, 0, 0, 120000), "pickup", 2, dt.date(2026, 3, 2)),
            ("e-2", "S", "C_01", dt.datetime(2026, 3, 2, 10, 0, 0), "Pickup", -1, dt.date(2026, 3, 1))]
    df = spark.createDataFrame(rows, "event_id string, station_id string, city_id string, ts_iso timestamp, "
                                     "kind string, delta bigint, event_date date")
    values = [r.value for r in ingest.encode_events(df).collect()]
    assert '"city_id":null' in values[0] and '"ts_iso":"2026-03-02T10:00:00.120000Z"' in values[0]
    assert '"ts_iso":"2026-03-02T10:00:00Z"' in values[1]


def test_time_zones_and_delta_forms(spark):
    texts = [
        '{"event_id":"a","station_id":"S","kind":"pickup","ts_iso":"2025-12-13T10:00:00Z","delta":"2"}',
        '{"event_id":"b","station_id":"S","kind":"pickup","ts_iso":"2025-12-13T12:00:00+02:00","delta":-1.9}',
        '{"event_id":"c","station_id":"S","kind":"pickup","ts_iso":"2025-12-13T10:00:00","delta":true}',
        '{"event_id":"d","station_id":"S","kind":"pickup","ts_iso":"2025-12-13T10:00:00","delta":"1.9"}',
        '{"event_id":"e","station_id":"S","kind":"pickup","ts_iso":"2026","delta":1}',
        '{"event_id":"f","kind":"pickup","ts_iso":"2025-12-13T10:00:00","delta":1}',
        '{"event_id":"g","station_id":"S","kind":"pickup","ts_iso":"2025-12-13T10:00:00","delta":1,"event_date":"13/12/2025"}',
        '[1, 2]',
        '{"event_id": "h", "station_id": "S", "kind": "pickup", "ts_iso": "2025-12-13T23:45:00', 
    ]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = {r.value: r for r in ingest.parse_events(df).collect()}
    ten = dt.datetime(2025, 12, 13, 10)
    assert [got[t].ts_iso for t in texts[:3]] == [ten, ten, ten]
    assert [got[t].delta for t in texts[:3]] == [2, -1, 1]
    assert [got[t].reject_reason for t in texts[3:]] == [
        "bad_delta", "bad_ts", "missing_station_id", "bad_event_date", "bad_json", "bad_json"]


def test_debug_lines_format(spark, sf001):
    events = spark.read.parquet(f"{sf001}/ride_events.parquet").limit(500).collect()
    want = collections.Counter()
    for e in events:
        ts = e.ts_iso.strftime("%Y-%m-%d %H:%M:%S")
        if e.ts_iso.microsecond:
            ts += ("." + f"{e.ts_iso.microsecond:06d}").rstrip("0")
        vals = [e.city_id, str(e.delta), e.event_date.isoformat(), e.event_id, e.kind, e.station_id, ts]
        want[",".join("None" if v is None else v for v in vals)] += 1
    df = spark.createDataFrame(events)
    got = collections.Counter(r.line for r in ingest.debug_lines(df).collect())
    assert got == want


def test_debug_lines_with_nulls_and_fractions(spark):
    rows = [(None, 3, dt.date(2026, 3, 2), "e-1", "dropoff ", "S", dt.datetime(2026, 3, 2, 0, 0, 0, 500000))]
    df = spark.createDataFrame(rows, "city_id string, delta bigint, event_date date, event_id string, "
                                     "kind string, station_id string, ts_iso timestamp")
    assert ingest.debug_lines(df).first().line == "None,3,2026-03-02,e-1,dropoff ,S,2026-03-02 00:00:00.5"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_handoff_round_trip(spark, sf):
    root = data_dir(sf)
    src = {r.id: r for r in spark.read.parquet(f"{root}/handoff_rows.parquet").collect()}
    back = {r.id: r for r in queries.csv_handoff(spark, root).collect()}
    assert back.keys() == src.keys()
    for k, r in src.items():
        b = back[k]
        assert b.created_at == r.created_at
        assert b.label == r.label or (r.label == "" and b.label is None), (r.label, b.label)




@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_envelope_quarantine_complements_the_landed_events(spark, sf):
    root = data_dir(sf)
    env = spark.read.parquet(f"{root}/event_envelopes.parquet").collect()
    want = {}
    for r in env:
        text, reason = decode(r.data)
        if reason is None:
            _, reason = validate(text)
        if reason is not None:
            want[r.delivery_id] = reason
    got = {r.delivery_id: r.reject_reason for r in queries.quarantine_invalid_envelopes(spark, root).collect()}
    assert got == want


def test_checks_read_whole_texts(spark):
    """Invented messages and payloads with something after, or twice in, what is valid."""
    good = '{"event_id": "x", "station_id": "s", "ts_iso": "2031-07-19T04:07:21Z", "kind": "pickup", "delta": 1}'
    texts = [good, good + " ", good + " xyz", good + good, good + ", 1", good + '], ["', "[" + good + "]", "", None,
             good.replace('"x"', '"first", "event_id": "last"'), '{"a": 1', good + ',"end"] tail']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id long, value string")
    got = {r.msg_id: (r.event_id, r.reject_reason) for r in ingest.parse_events(df).collect()}
    assert {i for i, (_, reason) in got.items() if reason is None} == {0, 1, 9}
    assert got[9][0] == "last" and {got[i][1] for i in got if i not in (0, 1, 9)} == {"bad_json"}
    data = spark.createDataFrame([("YWJj",), ("YWJj\n",), ("YWJj\r\n",), ("",)], "data string")
    assert [r.reason for r in ingest.decode_envelope(data).collect()] == [None, "bad_base64", "bad_base64", None]
    replies = spark.createDataFrame([(1, 200, '{"people": [{"name": "A", "craft": "B"}]} {}'), (2, 200, '{"people": [{"name": "A", "craft": "B"}]}')],
                                    "reply_id long, status int, body string")
    assert [r.reply_id for r in ingest.explode_people(replies).collect()] == [2]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_arrival_delays_by_day(spark, sf):
    root = data_dir(sf)
    days = collections.defaultdict(list)
    for m in {m.msg_id: m for m in spark.read.parquet(f"{root}/event_messages.parquet").collect()}.values():
        event, _ = validate(m.value)
        if event is not None:
            days[event[3].date()].append((m.publish_ts, (m.publish_ts - event[3]) // dt.timedelta(microseconds=1)))
    want = set()
    for day, rows in days.items():
        delays, midnight = sorted(d for _, d in rows), dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        want.add((day, len(rows), sum(d < 300_000_000 for d in delays), sum(t >= midnight for t, _ in rows),
                  delays[-(-99 * len(rows) // 100) - 1], delays[-1]))
    assert {tuple(r) for r in queries.arrival_delay_report(spark, root).collect()} == want


def test_arrival_percentile_of_a_day_with_many_messages(spark):
    delay = F.pmod(F.xxhash64("id"), F.lit(3_000_000_000))
    sent = F.lit(1_772_500_000_000_000)  # the time in the messages, which are made up for the test
    ids = spark.range(0, 400_000, 1, 4)
    messages = ids.select(
        F.col("id").alias("msg_id"), F.timestamp_micros(sent + delay).alias("publish_ts"),
        F.lit('{"event_id": "e", "station_id": "S", "ts_iso": "2026-03-03T01:06:40Z", "kind": "pickup", "delta": 1}').alias("value"))
    slowest_first = sorted((r[0] for r in ids.select(delay).collect()), reverse=True)
    row = ingest.arrival_delays(messages).first()
    assert (row.n_events, row.p99_delay_us, row.max_delay_us) == (400_000, slowest_first[4_000], slowest_first[0])
