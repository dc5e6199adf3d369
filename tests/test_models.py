"""Model fits against brute-force NumPy solutions on the same rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.operators import metrics, models

FEATS = ["feature_a", "feature_b", "feature_c"]


def _train_rows(spark, root):
    pdf = spark.read.parquet(f"{root}/regression_rows.parquet").toPandas()
    pdf = pdf.dropna(subset=FEATS + ["target"])
    side = pdf["row_id"].map(lambda r: int(hashlib.md5(f"7:{r}".encode()).hexdigest()[:8], 16) % 100 < 20)
    return pdf[~side], pdf[side]


def _lstsq(pdf):
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].astype(float) for f in FEATS])
    beta, *_ = np.linalg.lstsq(x, pdf["target"].to_numpy(float), rcond=None)
    return beta


def test_split_matches_md5_rule(spark, sf001):
    got = {r.row_id: r.is_test for r in queries.train_test_split(spark, sf001).collect()}
    for rid, is_test in got.items():
        assert is_test == (int(hashlib.md5(f"7:{rid}".encode()).hexdigest()[:8], 16) % 100 < 20)
    assert 0.15 < sum(got.values()) / len(got) < 0.25


def test_fit_linear_matches_numpy(spark, sf001):
    train, _ = _train_rows(spark, sf001)
    beta = _lstsq(train)
    r = queries.fit_linear(spark, sf001).collect()[0]
    assert r.n_train == len(train)
    np.testing.assert_allclose([r.intercept, r.coef_a, r.coef_b, r.coef_c], beta, rtol=1e-7, atol=1e-9)
    pred = beta[0] + sum(b * train[f] for b, f in zip(beta[1:], FEATS))
    y = train["target"].to_numpy()
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert r.r2_train == pytest.approx(r2, rel=1e-9)


def test_regression_metrics_match_numpy(spark, sf001):
    train, test = _train_rows(spark, sf001)
    beta = _lstsq(train)
    pred = beta[0] + sum(b * test[f] for b, f in zip(beta[1:], FEATS))
    e = test["target"].to_numpy() - pred.to_numpy()
    r = queries.regression_metrics(spark, sf001).collect()[0]
    assert r.n_test == len(test)
    assert r.mae == pytest.approx(np.abs(e).mean(), rel=1e-7)
    assert r.rmse == pytest.approx(np.sqrt((e ** 2).mean()), rel=1e-7)


def test_fit_per_city_matches_numpy(spark, sf001):
    train, _ = _train_rows(spark, sf001)
    out = {r.city_id: r for r in queries.fit_per_city(spark, sf001).collect()}
    for city, part in train.groupby("city_id"):
        beta = _lstsq(part)
        r = out[city]
        assert not r.used_global
        assert r.n_train == len(part)
        np.testing.assert_allclose([r.intercept, r.coef_a, r.coef_b, r.coef_c], beta, rtol=1e-6, atol=1e-8)


def test_group_fit_falls_back_on_thin_or_singular_groups(spark):
    rows = [
        ("thin", 1.0, 2.0, 1, 3.0), ("thin", 2.0, 1.0, 2, 4.0),  # fewer rows than parameters
        # feature_c is constant, so the system has no unique solution
        *[("flat", float(i), float(i % 3), 1, float(2 * i)) for i in range(10)],
        *[("good", float(i), float((i * 7) % 5), i % 4, 1.0 + 2 * i - (i * 7) % 5 + 0.5 * (i % 4)) for i in range(20)],
    ]
    df = spark.createDataFrame(rows, "city_id string, feature_a double, feature_b double, feature_c long, target double")
    # the good city again, in units a billion times apart
    df = df.union(df.where("city_id = 'good'").selectExpr("'units'", "feature_a * 1e-5", "feature_b * 1e5", "feature_c", "target"))
    fits = {r.city_id: r for r in models.fit_linear_by_group(df, "city_id", FEATS, min_rows=4).collect()}
    assert fits["thin"].used_global and fits["flat"].used_global and fits["thin"].intercept == fits["flat"].intercept
    assert not fits["good"].used_global and not fits["units"].used_global
    for city, want in (("good", [1.0, 2.0, -1.0, 0.5]), ("units", [1.0, 2e5, -1e-5, 0.5])):
        g = fits[city]
        np.testing.assert_allclose([g.intercept, g.coef_feature_a, g.coef_feature_b, g.coef_feature_c], want, rtol=1e-6)


def test_city_r_squared_matches_its_rows(spark, sf001):
    rows = queries.models.train_test_split(spark.read.parquet(f"{sf001}/regression_rows.parquet"), "row_id").where("is_test").dropna().toPandas()
    for r in queries.fit_per_city(spark, sf001).collect():
        part = rows[rows.city_id == r.city_id]
        e = part.target - (r.intercept + r.coef_a * part.feature_a + r.coef_b * part.feature_b + r.coef_c * part.feature_c)
        assert r.r2_test == pytest.approx(1 - (e**2).sum() / ((part.target - part.target.mean()) ** 2).sum())


def test_r2_constant_label(spark):
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "target double, prediction double")
    assert metrics.regression_metrics(df).collect()[0].r2 == 1.0
    df = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "target double, prediction double")
    assert metrics.regression_metrics(df).collect()[0].r2 == 0.0


def test_auc_counts_ties_half_and_approx_is_close(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.9), ("m", 1, 0.5), ("m", 0, 0.1), ("m", 1, None), ("z", 1, 0.3)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    got = {r.model: r.auc for r in metrics.roc_auc(df).collect()}
    # pairs: (0.9 vs 0.9) tie 0.5, (0.9 vs 0.1) 1, (0.5 vs 0.9) 0, (0.5 vs 0.1) 1 -> 2.5 / 4
    assert got["m"] == pytest.approx(0.625)
    assert got["z"] is None
    approx = {r.model: r.auc for r in metrics.approx_roc_auc(df).collect()}
    assert approx["m"] == pytest.approx(0.625, abs=0.005)
    assert approx["z"] is None


def test_curves_sum_to_totals_across_many_buckets(spark):
    rng = np.random.default_rng(3)
    rows = [("m", int(l), float(s)) for l, s in zip(rng.integers(0, 2, 3000), rng.random(3000).round(4))]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    roc = metrics.roc_curve(df).orderBy(F.col("threshold").desc()).collect()
    pos = sum(r[1] for r in rows)
    assert roc[-1].tp == pos and roc[-1].fp == len(rows) - pos
    tps = [r.tp for r in roc]
    assert tps == sorted(tps)
    # brute force at a few thresholds
    for r in roc[:: max(1, len(roc) // 7)]:
        assert r.tp == sum(1 for _, l, s in rows if l == 1 and s >= r.threshold)
        assert r.fp == sum(1 for _, l, s in rows if l == 0 and s >= r.threshold)


def test_curves_with_an_outlier_score(spark):
    # made-up scores: one far outlier and many close values
    rows = [("m", i % 2, 0.5 + i * 1e-7) for i in range(2000)] + [("m", 0, -1000.0)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    roc = metrics.roc_curve(df).orderBy(F.col("threshold").desc()).collect()
    assert len(roc) == len(rows)
    for k, r in enumerate(roc):
        assert r.tp == sum(1 for _, l, s in rows if l == 1 and s >= r.threshold)
        assert r.fp == sum(1 for _, l, s in rows if l == 0 and s >= r.threshold)


def test_approx_auc_is_close_with_outliers(spark):
    rng = np.random.default_rng(11)
    n = 4000
    labels = rng.integers(0, 2, n)
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.15), 0, 1)
    rows = [("m", int(l), float(s)) for l, s in zip(labels, scores)] + [("m", 1, 1e9), ("m", 0, -1e9)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    exact = metrics.roc_auc(df).first().auc
    approx = metrics.approx_roc_auc(df).first().auc
    assert abs(approx - exact) <= 0.005


def test_relative_bins_keep_order(spark):
    values = [-5.0, -1.0, -0.001, 0.0, 1e-300, 0.001, 0.5, 0.999, 1.0, 2.0, 3.999, 4.0, 1e12]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    keys = [r.k for r in df.select(metrics.relative_bin(F.col("s")).alias("k")).collect()]
    assert keys == sorted(keys)
    assert len(set(keys)) == len(values)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_auc_on_stored_scores(spark, sf):
    from tests.conftest import data_dir

    root = data_dir(sf)
    exact = {r.model: r.auc for r in queries.roc_auc(spark, root).collect()}
    approx = {r.model: r.auc for r in queries.approx_roc_auc(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for m, a in exact.items():
        assert (a is None) == (approx[m] is None)
        if a is not None:
            assert abs(approx[m] - a) <= 0.005
