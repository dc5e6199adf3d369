"""Keyed merge and upsert semantics on small hand-built feature rows (the
stations, times and values are made up for these tests)."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow.operators.store import DuplicateKeyError, assert_unique_keys, merge_features
from stationflow.schemas import FEATURE

T10 = dt.datetime(2026, 3, 9, 10, 0)
T11 = dt.datetime(2026, 3, 9, 11, 0)
MIDNIGHT = dt.datetime(2026, 3, 10, 0, 0)
D9 = dt.date(2026, 3, 9)


def frame(spark, rows):
    return spark.createDataFrame(rows, FEATURE)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def target(spark):
    return frame(spark, [
        ("C_01", "A", "pickup_count", "30m", 1.0, T10, D9),     # matched
        ("C_01", "A", "pickup_count", "30m", 1.0, T10, D9),     # matched repeat
        (None, "B", "pickup_count", "30m", 5.0, T10, D9),       # untouched
        ("C_02", "C", "dropoff_count", "60m", 2.0, T11, None),  # matched, legacy null day
        (None, None, "pickup_count", "30m", 9.0, T10, D9),      # null key never matches
    ])


@pytest.fixture
def source(spark):
    return frame(spark, [
        ("C_09", "A", "pickup_count", "30m", 3.0, T10, D9),
        ("C_09", "C", "dropoff_count", "60m", None, T11, D9),   # a null value overwrites
        ("C_03", "D", "pickup_count", "30m", 4.0, MIDNIGHT, D9),  # new key
        (None, None, "pickup_count", "30m", 7.0, T10, D9),      # null key: inserted
    ])


def test_merge_updates_inserts_and_keeps(target, source):
    out = merge_features(target, source)
    got = bag(out.drop("_merge"))
    want = sorted([
        ("C_01", "A", "pickup_count", "30m", 3.0, T10, D9),
        ("C_01", "A", "pickup_count", "30m", 3.0, T10, D9),
        (None, "B", "pickup_count", "30m", 5.0, T10, D9),
        ("C_02", "C", "dropoff_count", "60m", None, T11, None),
        (None, None, "pickup_count", "30m", 9.0, T10, D9),
        ("C_03", "D", "pickup_count", "30m", 4.0, MIDNIGHT, D9),
        (None, None, "pickup_count", "30m", 7.0, T10, D9),
    ], key=repr)
    assert got == want
    states = {r._merge: 0 for r in out.collect()}
    for r in out.collect():
        states[r._merge] += 1
    assert states == {"updated": 3, "kept": 2, "inserted": 2}


def test_merge_twice_equals_once(target, source):
    keyed = source.where(F.col("station_id").isNotNull())
    once = merge_features(target, keyed).drop("_merge")
    assert bag(merge_features(once, keyed).drop("_merge")) == bag(once)


def test_null_key_source_row_never_matches(spark, target, source):
    once = merge_features(target, source).drop("_merge")
    twice = merge_features(once, source).drop("_merge")
    null_rows = twice.where(F.col("station_id").isNull() & (F.col("value") == 7.0))
    assert null_rows.count() == 2


def test_duplicate_source_key_raises(spark, source):
    dup = source.unionByName(source.limit(1))
    with pytest.raises(DuplicateKeyError):
        assert_unique_keys(dup)
