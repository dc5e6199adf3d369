"""Windowed features on small events invented for each test, and laws over the
stored events."""

import datetime as dt

from pyspark.sql import functions as F

from stationflow.operators import features as feat

SCHEMA = "event_id string, station_id string, city_id string, ts_iso timestamp, kind string, delta bigint, event_date date"


def events(spark, rows):
    full = [(e, s, c, t, k, d, t.date()) for e, s, c, t, k, d in rows]
    return spark.createDataFrame(full, SCHEMA)


def day(h, m=0, s=0, us=0, d=8):
    return dt.datetime(2025, 12, d, h, m, s, us)


def rows_of(df):
    return sorted((r.station_id, r.feature_name, r.window_len, r.value, r.as_of) for r in df.collect())


def test_busy_and_quiet_stations(spark):
    """Seven rides around a tide change at two invented piers, none at a round time."""
    start = dt.datetime(2031, 7, 19, 4, 7, 21)
    rides = [("PIER-N", "dropoff", 0), ("PIER-N", "dropoff", 9), ("PIER-N", "pickup", 17), ("PIER-N", "dropoff", 55),
             ("PIER-S", "pickup", 25), ("PIER-S", "pickup", 31), ("PIER-S", "repair", 33)]
    ev = events(spark, [(f"tide-{i}", s, "C_07", start + dt.timedelta(minutes=m), k, 1) for i, (s, k, m) in enumerate(rides)])
    half_past, five, six = (dt.datetime(2031, 7, 19, h, m) for h, m in ((4, 30), (5, 0), (6, 0)))
    assert rows_of(feat.station_features(ev)) == sorted([
        ("PIER-N", "dropoff_count", "60m", 2.0, five), ("PIER-N", "dropoff_count", "60m", 1.0, six),
        ("PIER-N", "pickup_count", "30m", 1.0, half_past), ("PIER-S", "pickup_count", "30m", 2.0, five),
    ])
    trailing = {(s, n): v for s, n, _, v, _ in rows_of(feat.trailing_count_features(ev, five, "5h"))}
    assert trailing == {("PIER-N", "dropoff_count"): 2.0, ("PIER-N", "pickup_count"): 1.0, ("PIER-S", "dropoff_count"): 0.0, ("PIER-S", "pickup_count"): 2.0}


def test_window_edges_midnight_and_delta(spark):
    ev = events(spark, [
        ("a", "S", "C_02", day(10, 29, 59, 999999), "pickup", 5),
        ("b", "S", "C_01", day(10, 30), "pickup", 1),
        ("c", "S", None, day(23, 45), "pickup", 1),
    ])
    out = sorted((r.as_of, r.value, r.event_date, r.city_id) for r in feat.station_features(ev).collect())
    assert out == [
        (day(10, 30), 1.0, dt.date(2025, 12, 8), "C_02"),
        (day(11), 1.0, dt.date(2025, 12, 8), "C_01"),
        (day(0, d=9), 1.0, dt.date(2025, 12, 8), None),
    ]


def test_trailing_bounds_and_other_kinds(spark):
    ev = events(spark, [
        ("a", "S", None, day(6), "pickup", 1),      # exactly as_of - 5h: counted
        ("b", "S", None, day(11), "pickup", 1),     # exactly as_of: not counted
        ("c", "Q", "C_04", day(9), "other", 1),     # only another kind: zeros
        ("d", "Q", None, day(9), "Pickup", 1),
    ])
    got = rows_of(feat.trailing_count_features(ev, day(11), "5h"))
    assert got == [
        ("Q", "dropoff_count", "5h", 0.0, day(11)),
        ("Q", "pickup_count", "5h", 0.0, day(11)),
        ("S", "dropoff_count", "5h", 0.0, day(11)),
        ("S", "pickup_count", "5h", 1.0, day(11)),
    ]
    assert feat.station_features(ev.where(F.col("station_id") == "Q")).count() == 0


def test_empty_input_gives_nothing(spark):
    ev = spark.createDataFrame([], SCHEMA)
    assert feat.station_features(ev).count() == 0
    assert feat.trailing_count_features(ev, day(11)).count() == 0
    assert feat.backfill_trailing_features(ev).count() == 0


def test_counts_sum_to_rows(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/ride_events.parquet")
    total = feat.station_features(ev).agg(F.sum("value")).first()[0]
    assert total == ev.where(F.col("kind").isin("pickup", "dropoff")).count()


def test_backfill_equals_trailing_at_ticks(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/ride_events.parquet")
    back = feat.backfill_trailing_features(ev)
    for tick in [dt.datetime(2026, 3, 2, 3, 30), dt.datetime(2026, 3, 9, 12), dt.datetime(2026, 3, 16, 4, 30)]:
        at = back.where(F.col("as_of") == F.lit(tick))
        want = feat.trailing_count_features(ev, tick.replace(tzinfo=dt.timezone.utc), "5h")
        assert sorted(map(tuple, at.collect())) == sorted(map(tuple, want.collect()))


def test_union_keeps_repeats_and_matches_names(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/ride_events.parquet")
    one = feat.pickup_count_30m(ev)
    other = feat.dropoff_count_60m(ev)
    both = feat.union_features(one, other.select(*reversed(other.columns)), one)
    assert both.columns == one.columns and both.count() == 2 * one.count() + other.count()
    assert both.exceptAll(one).exceptAll(one).exceptAll(other).isEmpty()


def test_approximate_peak_flags_are_close(spark):
    """At an accuracy of 100 the quantile's rank may be off by one station in a hundred."""
    events = spark.range(1, 2001).select(
        F.col("id").cast("string").alias("station_id"), F.lit("C_01").alias("city_id"), F.lit(dt.datetime(2026, 3, 2)).alias("ts_iso"),
        F.explode(F.sequence(F.lit(1), F.col("id").cast("int"), F.lit(10))).alias("n"))
    flags = feat.peak_station_feature(events, "2026-03-16T00:00:00Z", 0.9, approximate=True, accuracy=100)
    row = flags.agg(F.avg("value").alias("share"), F.count("*").alias("n")).first()
    assert row.n == 2000 and abs(row.share - 0.1) <= 0.015
