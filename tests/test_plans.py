"""Physical plans: filters and column pruning reach the Parquet scan, the
feature aggregations are hash-based, and no Python runs in them."""

import re

import pytest

from stationflow import queries
from stationflow.operators import features as feat


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_trailing_window_is_pushed_to_the_scan(spark, sf001, capsys):
    plan = plan_of(queries.trailing_count_features(spark, sf001), capsys)
    assert "GreaterThanOrEqual(ts_iso,2026-03-09 07:00:00.0)" in plan
    assert "LessThan(ts_iso,2026-03-09 12:00:00.0)" in plan


def test_flagship_reads_only_needed_columns_and_hash_aggregates(spark, sf001, capsys):
    plan = plan_of(queries.station_window_features(spark, sf001), capsys)
    assert "ReadSchema: struct<station_id:string,city_id:string,ts_iso:timestamp,kind:string>" in plan
    assert "PushedFilters: [In(kind, [dropoff,pickup])]" in plan
    assert "HashAggregate" in plan


@pytest.mark.parametrize("name", [
    "station_window_features", "trailing_count_features", "backfill_trailing_features",
    "merge_features", "latest_features", "roc_curve", "quarantine_invalid_messages",
])
def test_no_python_in_plans(spark, sf001, capsys, name):
    plan = plan_of(getattr(queries, name)(spark, sf001), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_partial_aggregation_before_the_shuffle(spark, sf001, capsys):
    events = spark.read.parquet(f"{sf001}/ride_events.parquet")
    plan = plan_of(feat.backfill_trailing_features(events), capsys)
    nodes = [line.split(")", 1)[1].split()[0] for line in plan.splitlines() if re.match(r"^\(\d+\) ", line)]
    assert nodes.index("HashAggregate") < nodes.index("Exchange")


def test_curves_do_not_gather_a_models_scores(spark, sf001):
    """Scores move by model and score, or by model and range, never by model alone."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = queries.roc_curve(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    by_model = [line for line in plan.splitlines() if re.search(r"hashpartitioning\(model#\d+, \d+\)", line)]
    assert "BroadcastHashJoin [model" in plan and len(by_model) <= 1  # the few totals per range
