"""Property tests: encoding then validating events gives them back, and the
merge is idempotent, for generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.operators.ingest import encode_events, parse_events
from stationflow.operators.store import merge_features
from stationflow.schemas import FEATURE, RAW_EVENT

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
instant = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1))
event = st.tuples(
    text, text, st.none() | text, instant, text,
    st.integers(min_value=-(2**62), max_value=2**62),
    st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2100, 1, 1)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40))
def test_encode_then_validate_round_trips(spark, rows):
    df = spark.createDataFrame(rows, RAW_EVENT)
    back = parse_events(encode_events(df))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    got = sorted(map(tuple, back.select(*RAW_EVENT.fieldNames()).collect()), key=repr)
    assert got == sorted(map(tuple, df.collect()), key=repr)


feature = st.tuples(
    st.none() | st.sampled_from(["C_01", "C_02"]),
    st.sampled_from(["A", "B", "C"]),
    st.sampled_from(["pickup_count", "dropoff_count"]),
    st.sampled_from(["30m", "60m"]),
    st.none() | st.floats(min_value=0, max_value=100, allow_nan=False),
    st.sampled_from([dt.datetime(2026, 3, 9, h) for h in range(3)]),
    st.none() | st.just(dt.date(2026, 3, 9)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(feature, max_size=30), st.lists(feature, max_size=30, unique_by=lambda r: (r[1], r[2], r[3], r[5])))
def test_merge_is_idempotent_and_counts_rows(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, FEATURE)
    source = spark.createDataFrame(source_rows, FEATURE)
    once = merge_features(target, source)
    assert once.where(F.col("_merge") != "inserted").count() == len(target_rows)
    once = once.drop("_merge")
    twice = merge_features(once, source).drop("_merge")
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["S", "T", "U"]),
        st.none() | st.sampled_from(["C_01", "C_02"]),
        st.integers(min_value=0, max_value=12 * 3600 - 1),
        st.sampled_from(["pickup", "dropoff", "other", "Pickup", "dropoff "]),
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events_strategy, st.integers(min_value=1, max_value=24))
def test_backfill_tick_equals_trailing_job(spark, rows, tick_index):
    from stationflow.operators import features as feat

    base = dt.datetime(2026, 3, 2)
    full = [(f"e-{i}", s, c, base + dt.timedelta(seconds=t), k, 1, base.date()) for i, (s, c, t, k) in enumerate(rows)]
    events = spark.createDataFrame(full, RAW_EVENT)
    tick = base + dt.timedelta(minutes=30 * tick_index)
    back = feat.backfill_trailing_features(events).where(F.col("as_of") == F.lit(tick))
    want = feat.trailing_count_features(events, tick.replace(tzinfo=dt.timezone.utc), "5h")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    total = feat.station_features(events).agg(F.sum("value")).first()[0] or 0
    assert total == sum(1 for r in rows if r[3] in ("pickup", "dropoff"))
