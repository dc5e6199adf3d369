"""Training workflow: prepare, split, fit candidates, select on held-out R
squared, publish the winner with metadata, and score with the published model."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.models import (
    complete_rows,
    fit_linear_model,
    r2_score,
    score_linear,
    train_test_split,
)
from stationflow.session import read_text_file, write_text_file

log = logging.getLogger("stationflow.training")

DEFAULT_CANDIDATES = (
    ("lr_ab", ["feature_a", "feature_b"]),
    ("lr_abc", ["feature_a", "feature_b", "feature_c"]),
)


def model_path(root: str, env: str) -> str:
    """The one place a published model of an environment lives."""
    return f"{root.rstrip('/')}/models/{env}"


def select_best_model(train: DataFrame, test: DataFrame, candidates=DEFAULT_CANDIDATES,
                      label: str = "target") -> tuple[list[tuple], list[PipelineModel], int]:
    """Fit each candidate (name, features) on ``train`` and score it on both
    sides. Returns the result rows (name, position, feature count, training
    R squared, held-out R squared), the fitted models, and the index of the
    winner: the greatest held-out R squared, ties to the earlier candidate."""
    results, fitted = [], []
    for position, (name, feats) in enumerate(candidates, start=1):
        model = fit_linear_model(train, feats, label)
        sides = train.withColumn("is_test", F.lit(False)).unionByName(test.withColumn("is_test", F.lit(True)))
        scored = score_linear(model, sides)
        r2 = scored.groupBy("is_test").agg(r2_score(scored, label).alias("r2")).collect()
        by_side = {bool(r["is_test"]): r["r2"] for r in r2}
        results.append((name, position, len(feats), by_side.get(False), by_side.get(True)))
        fitted.append(model)
    best = max(range(len(results)), key=lambda i: (
        results[i][4] if results[i][4] is not None else float("-inf"), -results[i][1]))
    return results, fitted, best


def publish_model(spark: SparkSession, model: PipelineModel, root: str, env: str, metadata: dict) -> str:
    """Store a model and its metadata JSON under the environment's one model
    path, replacing what was published there before."""
    target = model_path(root, env)
    model.write().overwrite().save(f"{target}/model")
    write_text_file(spark, f"{target}/metadata.json", json.dumps({**metadata, "env": env}))
    log.info("published to %s: %s", target, metadata)
    return target


def train_select_publish(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    run_ts: dt.datetime,
    env: str = "dev",
    candidates=DEFAULT_CANDIDATES,
    label: str = "target",
    key: str = "row_id",
) -> DataFrame:
    """Fit each candidate on the training rows and publish the best.

    The prepared rows (complete rows with their split side) are written once
    as snappy Parquet and read back, so every fit reads the same stable input
    and a lost executor recomputes from files rather than from the source.
    The winner has the greatest held-out R squared, ties going to the first
    candidate. Returns one row per candidate.
    """
    features = sorted({f for _, fs in candidates for f in fs})
    prepared_path = f"{root.rstrip('/')}/prepared"
    prepared = train_test_split(complete_rows(rows, features + [label]), key)
    prepared.write.mode("overwrite").option("compression", "snappy").parquet(prepared_path)
    prepared = spark.read.parquet(prepared_path)
    train = prepared.where(~F.col("is_test")).drop("is_test")
    test = prepared.where(F.col("is_test")).drop("is_test")
    results, fitted, best = select_best_model(train, test, candidates, label)
    publish_model(spark, fitted[best], root, env, {
        "label": results[best][0],
        "version": run_ts.strftime("%Y%m%d%H%M%S"),
        "r2": results[best][4],
        "trained_at": run_ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "validation_date": (run_ts.date() - dt.timedelta(days=1)).isoformat(),
    })
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(results)],
        "label string, position int, n_features int, r2_train double, r2_test double, winner boolean",
    )


def load_published(spark: SparkSession, root: str, env: str = "dev") -> tuple[PipelineModel, dict]:
    target = model_path(root, env)
    meta = json.loads(read_text_file(spark, f"{target}/metadata.json"))
    return PipelineModel.load(f"{target}/model"), meta


def batch_predict(spark: SparkSession, root: str, rows: DataFrame, key: str = "row_id",
                  label: str = "target", env: str = "dev") -> DataFrame:
    """Score every row still lacking a label with the published model. The
    label column need not exist."""
    model, _ = load_published(spark, root, env)
    todo = rows.where(F.col(label).isNull()) if label in rows.columns else rows
    return score_linear(model, todo).select(key, "prediction")
