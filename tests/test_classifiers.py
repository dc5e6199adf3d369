"""Classifier fits against a direct minimisation of the same objective, and
the laws of out-of-fold prediction."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow import queries
from stationflow.operators import metrics, models

C = 1e5


def objective(X, y, b, W):
    z = X @ W.T + b
    z = z - z.max(axis=1, keepdims=True)
    logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    return C * -logp[np.arange(len(y)), y].sum() + 0.5 * (W ** 2).sum()


def newton_minimum(X, y, k=3, iters=200):
    n, d = X.shape
    Xa = np.column_stack([np.ones(n), X])
    theta = np.zeros((k, d + 1))
    Y = np.eye(k)[y]
    pen = np.diag([1e-9] + [1.0] * d)
    for _ in range(iters):
        z = Xa @ theta.T
        z -= z.max(axis=1, keepdims=True)
        P = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        g = C * (P - Y).T @ Xa + theta @ pen
        H = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for c in range(k):
                w = P[:, a] * ((a == c) - P[:, c])
                H[a * (d + 1):(a + 1) * (d + 1), c * (d + 1):(c + 1) * (d + 1)] = C * (Xa * w[:, None]).T @ Xa
        H += np.kron(np.eye(k), pen)
        step = np.linalg.solve(H, g.ravel()).reshape(k, d + 1)
        f0 = objective(X, y, theta[:, 0], theta[:, 1:])
        t = 1.0
        while objective(X, y, (theta - t * step)[:, 0], (theta - t * step)[:, 1:]) > f0 and t > 1e-8:
            t /= 2
        theta = theta - t * step
        if np.abs(t * step).max() < 1e-10:
            break
    return theta


def test_logistic_reaches_the_minimum(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/class_samples.parquet").toPandas().dropna(subset=["x0", "x1"])
    X, y = pdf[["x0", "x1"]].to_numpy(float), pdf["label"].to_numpy(int)
    theta = newton_minimum(X, y)
    best = objective(X, y, theta[:, 0], theta[:, 1:])
    rows = sorted(queries.train_class_logistic(spark, sf001).collect(), key=lambda r: r.class_label)
    assert [r.class_label for r in rows] == [0, 1, 2]
    assert all(r.n_rows == len(pdf) and r.n_features == 2 for r in rows)
    b = np.array([r.intercept for r in rows])
    W = np.array([[r.coef_x0, r.coef_x1] for r in rows])
    assert abs(b.sum()) < 1e-6
    assert objective(X, y, b, W) <= best * (1 + 1e-4)


def test_predictions_are_probabilities_with_argmax(spark, sf001):
    out = queries.predict_classes(spark, sf001).collect()
    samples = spark.read.parquet(f"{sf001}/class_samples.parquet")
    assert len(out) == samples.count()
    nulls = {r.sample_id for r in samples.where(F.col("x0").isNull() | F.col("x1").isNull()).collect()}
    for r in out:
        if r.sample_id in nulls:
            assert r.prediction is None and r.prob_0 is None
            continue
        p = [r.prob_0, r.prob_1, r.prob_2]
        assert sum(p) == pytest.approx(1.0)
        assert r.prediction == int(np.argmax(p))


def test_cross_val_laws(spark, sf001):
    out = queries.cross_val_predict(spark, sf001)
    rows = out.collect()
    for r in rows:
        assert r.fold == int(hashlib.md5(f"42:{r.sample_id}".encode()).hexdigest()[:8], 16) % 3
        assert 0.0 <= r.proba <= 1.0
    scored = out.select(F.lit("rf").alias("model"), F.col("y").alias("label"), F.col("proba").alias("score"))
    assert metrics.roc_auc(scored).first().auc >= 0.8


def test_out_of_fold_probability_ignores_own_label(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(240, 2))
    y = (x[:, 0] + 0.3 * rng.normal(size=240) > 0).astype(int)
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "sample_id long, x0 double, x1 double, y int")
    base = {r.sample_id: (r.fold, r.proba) for r in models.cross_val_predict(df, ["x0", "x1"], "y", "sample_id", num_trees=10).collect()}
    fold0 = {k for k, (f, _) in base.items() if f == 0}
    flipped = df.withColumn("y", F.when(F.col("sample_id").isin(list(fold0)), 1 - F.col("y")).otherwise(F.col("y")))
    again = {r.sample_id: r.proba for r in models.cross_val_predict(flipped, ["x0", "x1"], "y", "sample_id", num_trees=10).collect()}
    for k in fold0:
        assert again[k] == pytest.approx(base[k][1])


def test_training_publishes_winner_and_reloads(spark, sf001):
    res = {r.label: r for r in queries.train_select_publish(spark, sf001).collect()}
    assert res["lr_abc"].winner and not res["lr_ab"].winner
    preds = queries.batch_predict_regression(spark, sf001).collect()
    fit = queries.fit_linear(spark, sf001).first()
    rows = {r.row_id: r for r in spark.read.parquet(f"{sf001}/regression_rows.parquet").where("target IS NULL").collect()}
    assert len(preds) == len(rows)
    for p in preds:
        r = rows[p.row_id]
        if r.feature_a is None or r.feature_b is None:
            assert p.prediction is None
        else:
            want = fit.intercept + fit.coef_a * r.feature_a + fit.coef_b * r.feature_b + fit.coef_c * r.feature_c
            assert p.prediction == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_reloaded_model_scores_exactly_as_fitted(spark, sf001):
    from stationflow.plans import training
    from stationflow.session import fresh_dir

    rows = spark.read.parquet(f"{sf001}/regression_rows.parquet")
    root = fresh_dir(spark, "publish")
    import datetime as dt
    training.train_select_publish(spark, rows, root, dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))
    loaded, meta = training.load_published(spark, root, "dev")
    assert meta["env"] == "dev" and meta["validation_date"] == "2026-03-15" and meta["label"] == "lr_abc"
    fitted = models.fit_linear_model(
        models.train_test_split(models.complete_rows(rows, ["feature_a", "feature_b", "feature_c", "target"]), "row_id")
        .where(~F.col("is_test")), ["feature_a", "feature_b", "feature_c"])
    a = {r.row_id: r.prediction for r in models.score_linear(loaded, rows).select("row_id", "prediction").collect()}
    b = {r.row_id: r.prediction for r in models.score_linear(fitted, rows).select("row_id", "prediction").collect()}
    assert a == b
