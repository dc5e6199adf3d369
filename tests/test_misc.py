"""Text, JSON and scoring queries against plain-Python versions."""

import collections
import hashlib
import json

import numpy as np
import pytest

from stationflow import queries
from stationflow.operators import ingest
from tests.conftest import data_dir


def test_delimited_filter_matches_python(spark, sf001):
    lines = [r.line for r in ingest.debug_lines(spark.read.parquet(f"{sf001}/ride_events.parquet")).collect()]
    want = collections.Counter(l for l in lines if len(l.split(",")) > 4 and l.split(",")[4] == "pickup")
    got = collections.Counter(r.line for r in queries.filter_delimited_lines(spark, sf001).collect())
    assert got == want


def test_delimited_filter_edge_lines(spark):
    # made-up lines: too few fields, blanks and case that must not match
    rows = [("a,b,c,d,pickup",), ("a,b,c,d,Pickup",), ("a,b,c,d,pickup ",), ("a,b,c",), (",,,,pickup,",)]
    df = spark.createDataFrame(rows, "line string")
    got = sorted(r.line for r in ingest.filter_delimited(df, 4, "pickup").collect())
    assert got == sorted(["a,b,c,d,pickup", ",,,,pickup,"])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_people_lines_match_python(spark, sf):
    root = data_dir(sf)
    want = {}
    for r in spark.read.parquet(f"{root}/api_replies.parquet").collect():
        if r.status != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("people"), list):
            continue
        for i, p in enumerate(doc["people"]):
            craft = p.get("craft") if isinstance(p, dict) else None
            name = p.get("name") if isinstance(p, dict) else None
            line = None if craft is None or name is None else f"{name} is currently in space flying on the {craft}! Hello! :)"
            want[(r.reply_id, i)] = (craft, name, line)
    got = {(r.reply_id, r.position): (r.craft, r.name, r.line) for r in queries.api_reply_people_lines(spark, root).collect()}
    assert got == want


def test_preview_rows_are_stored_rows(spark, sf001):
    stored = collections.Counter(tuple(r) for r in spark.read.parquet(f"{sf001}/ride_events.parquet").collect())
    got = collections.Counter(tuple(r) for r in queries.preview_rows(spark, sf001).collect())
    assert sum(got.values()) == 5
    assert all(stored[k] >= n for k, n in got.items())


def test_score_per_city_uses_city_parameters(spark, sf001):
    params = {r.city_id: r for r in queries.fit_per_city(spark, sf001).collect()}
    rows = {r.row_id: r for r in spark.read.parquet(f"{sf001}/regression_rows.parquet").where("target IS NULL").collect()}
    got = queries.score_per_city(spark, sf001).collect()
    assert len(got) == len(rows)
    for g in got:
        r, p = rows[g.row_id], params[g.city_id]
        if None in (r.feature_a, r.feature_b, r.feature_c):
            assert g.prediction is None
        else:
            want = p.intercept + p.coef_a * r.feature_a + p.coef_b * r.feature_b + p.coef_c * r.feature_c
            assert g.prediction == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_fit_per_city_r2_on_test_rows(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/regression_rows.parquet").toPandas()
    pdf = pdf.dropna(subset=["feature_a", "feature_b", "feature_c", "target"])
    side = pdf["row_id"].map(lambda r: int(hashlib.md5(f"7:{r}".encode()).hexdigest()[:8], 16) % 100 < 20)
    test = pdf[side]
    for r in queries.fit_per_city(spark, sf001).collect():
        part = test[test.city_id == r.city_id]
        pred = r.intercept + r.coef_a * part.feature_a + r.coef_b * part.feature_b + r.coef_c * part.feature_c
        y = part.target.to_numpy()
        r2 = 1 - ((y - pred.to_numpy()) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r.r2_test == pytest.approx(r2, rel=1e-9)
    assert np.isfinite(r2)
