"""Model fitting and scoring on Spark.

Least squares runs as Spark MLlib's normal-equation solver (one pass over the
rows for the sufficient statistics, a tiny solve on the driver), or, per
group, as one aggregation of means and covariances followed by a solve per
group in a vectorised task. Logistic regression and random forests are MLlib
estimators. Scoring is a column expression or ``transform``: no shuffle.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.hashing import hash_bucket
from stationflow.operators.metrics import r2_expr
from stationflow.session import fresh_dir

log = logging.getLogger("stationflow.models")


def train_test_split(df: DataFrame, key: str, test_percent: int = 20, seed: int = 7) -> DataFrame:
    """Add ``is_test``: a deterministic split by MD5 of '<seed>:<key>'.

    About ``test_percent`` of rows are test rows. The side of a row depends
    only on its key, never on partitioning or on other rows.
    """
    return df.withColumn("is_test", hash_bucket(F.col(key), seed, 100) < F.lit(test_percent))


def select_features(df: DataFrame, features: list[str], label: str | None = None,
                    output: str = "features") -> DataFrame:
    """Model input: the named feature columns assembled into one vector
    column, plus the label when given (rows to score need none). Rows with a
    null feature keep a NaN in the vector."""
    assembler = VectorAssembler(inputCols=features, outputCol=output, handleInvalid="keep")
    cols = [output] + ([label] if label else [])
    return assembler.transform(df).select(*[c for c in df.columns if c not in cols], *cols)


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# --- least squares ----------------------------------------------------------------

@dataclass
class LinearFit:
    """Parameters of a fitted linear model."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    n_rows: int

    def predict(self) -> Column:
        """intercept + sum(coef * feature); null when a feature is null."""
        expr = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(c) * F.col(f)
        return expr


def linear_pipeline(features: list[str], label: str = "target") -> Pipeline:
    """VectorAssembler + unpenalised least squares with an intercept."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    )
    return Pipeline(stages=[assembler, lr])


def fit_linear_model(train: DataFrame, features: list[str], label: str = "target") -> PipelineModel:
    """Least squares of label on features over complete rows."""
    rows = complete_rows(train, features + [label])
    return linear_pipeline(features, label).fit(rows)


def linear_params(model: PipelineModel, features: list[str], n_rows: int = 0) -> LinearFit:
    lr = model.stages[-1]
    return LinearFit(features, float(lr.intercept), [float(x) for x in lr.coefficients], n_rows)


def score_linear(model: PipelineModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Add the model's prediction; null where an input feature is null."""
    scored = model.transform(df).drop("features")
    pred = F.col("prediction")
    scored = scored.withColumn("prediction", F.when(~F.isnan(pred), pred))
    if output != "prediction":
        scored = scored.withColumnRenamed("prediction", output)
    return scored


def r2_score(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> Column:
    """Aggregate expression: 1 - SSres/SStot, with the constant-label rule."""
    e = F.col(label) - F.col(prediction)
    return r2_expr(F.sum(e * e), F.var_pop(F.col(label)) * F.count(F.lit(1)))


# --- least squares per group -------------------------------------------------------

def _moments(rows: DataFrame, group: str, features: list[str], label: str, held_out: str | None) -> DataFrame:
    """Count, means and covariances of each group's training and held-out rows,
    and of all groups together, in one pass. Incomplete rows only list their group."""
    columns = [*features, label]
    complete = F.lit(True)
    for c in columns:
        complete = complete & F.col(c).isNotNull()
    side = F.when(~complete, "incomplete").when(F.col(held_out) if held_out else F.lit(False), "test").otherwise("train")
    sides = rows.select(group, side.alias("side"), *[F.col(c).cast("double").alias(c) for c in columns])
    return sides.groupingSets([[group, "side"], ["side"]], group, "side").agg(
        F.grouping(group).alias("overall"), F.count("*").alias("n"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(a, b) for a in columns for b in columns]).alias("covariances"))


def _solve(n: np.ndarray, means: np.ndarray, cov: np.ndarray, need: int) -> np.ndarray:
    """Intercept and coefficients of every group at once; NaN where the rows do not determine them.

    The systems are scaled to correlations, so the features' units don't matter.
    """
    p = cov.shape[1] - 1
    scale = np.sqrt(np.maximum(np.diagonal(cov, axis1=1, axis2=2), 0))
    out = np.full((len(n), p + 1), np.nan)
    ok = (n >= need) & (scale[:, :p] > 0).all(axis=1)
    safe = np.where(scale > 0, scale, 1.0)
    corr = cov / safe[:, :, None] / safe[:, None, :]
    ok[ok] = np.linalg.matrix_rank(corr[ok, :p, :p], tol=1e-10) == p
    coef = np.linalg.solve(corr[ok, :p, :p], corr[ok, :p, p:])[:, :, 0] * safe[ok, p:] / safe[ok, :p]
    out[ok, 1:] = coef
    out[ok, 0] = means[ok, p] - (coef * means[ok, :p]).sum(axis=1)
    return out


def _r_squared(beta: np.ndarray, n: np.ndarray, means: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """R squared from the moments of the rows a fit is held against."""
    p = cov.shape[1] - 1
    direction = np.concatenate([-beta[:, 1:], np.ones((len(beta), 1))], axis=1)
    residual = np.einsum("gi,gij,gj->g", direction, cov, direction) + ((direction * means).sum(axis=1) - beta[:, 0]) ** 2
    total = cov[:, p, p]
    constant = np.where(residual <= 1e-12 * np.maximum(1.0, means[:, p] ** 2), 1.0, 0.0)
    return np.where(n == 0, np.nan, np.where(total > 0, 1 - residual / np.where(total > 0, total, 1), constant))


def fit_linear_by_group(rows: DataFrame, group: str, features: list[str], label: str = "target",
                        held_out: str | None = None, min_rows: int | None = None) -> DataFrame:
    """One least-squares fit per group, and its R squared on held-out rows.

    One aggregation gives every group's moments, so a dominant group costs no
    more than any other; the small systems are solved together. A group with
    fewer than ``min_rows`` training rows (default: features + 1), or whose rows
    leave the solution open, takes the fit over all groups (``used_global``).
    """
    size, need = len(features) + 1, len(features) + 1 if min_rows is None else min_rows
    path = fresh_dir(rows.sparkSession, "moments")
    _moments(rows, group, features, label, held_out).write.parquet(path)
    moments = rows.sparkSession.read.parquet(path)

    def arrays(frame, side):
        n = frame[f"{side}_n"].fillna(0).to_numpy(dtype=np.int64)
        parts = []
        for name, width in (("means", size), ("covariances", size * size)):
            rows = [np.zeros(width) if v is None else np.array(v, dtype=float) for v in frame[f"{side}_{name}"]]
            parts.append(np.array(rows, dtype=float).reshape(len(frame), width))
        return n, parts[0], parts[1].reshape(-1, size, size)

    def by_side(rows: DataFrame) -> DataFrame:
        stats = F.struct("n", "means", "covariances")
        wide = rows.groupBy(group).agg(*[F.max(F.when(F.col("side") == s, stats)).alias(s) for s in ("train", "test")])
        return wide.select(group, *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("train", "test") for c in ("n", "means", "covariances")])

    everyone = by_side(moments.where("overall = 1")).toPandas()
    overall = _solve(*arrays(everyone, "train"), need)[0] if len(everyone) else np.full(size, np.nan)

    def solve(batches):
        for frame in batches:
            train = arrays(frame, "train")
            beta = _solve(*train, need)
            fallen = np.isnan(beta[:, 0])
            beta[fallen] = overall
            out = {group: frame[group], "n_train": train[0], "intercept": beta[:, 0]}
            out |= {f"coef_{f}": beta[:, i + 1] for i, f in enumerate(features)}
            yield pd.DataFrame(out | {"r2_test": _r_squared(beta, *arrays(frame, "test")), "used_global": fallen})

    group_type = rows.schema[group].dataType.simpleString()
    coefs = ", ".join(f"coef_{f} double" for f in features)
    return by_side(moments.where("overall = 0")).mapInPandas(
        solve, f"{group} {group_type}, n_train long, intercept double, {coefs}, r2_test double, used_global boolean")


def predict_with(params: DataFrame, features: list[str]) -> Column:
    """Prediction from a row that carries intercept and coef_<feature> columns."""
    expr = F.col("intercept")
    for f in features:
        expr = expr + F.col(f"coef_{f}") * F.col(f)
    return expr


# --- classification ------------------------------------------------------------------

def fit_logistic(df: DataFrame, features: list[str], label: str, C: float = 1e5,
                 max_iter: int = 10000, tol: float = 1e-12) -> tuple[PipelineModel, int]:
    """Multinomial logistic regression minimising
    C * sum(-log p(label|x)) + 0.5 * |W|^2 (intercepts unpenalised).

    MLlib minimises mean loss + regParam/2 * |W|^2, so regParam = 1/(C n).
    Returns the model and the number of rows used.
    """
    rows = complete_rows(df, features + [label]).withColumn(label, F.col(label).cast("double"))
    n = rows.count()
    if n == 0:
        raise ValueError("no complete rows to fit")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, family="multinomial",
        regParam=1.0 / (C * n), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    model = Pipeline(stages=[assembler, lr]).fit(rows)
    return model, n


def logistic_summary(model: PipelineModel, n_rows: int, spark) -> DataFrame:
    """One row per class: centred intercept, coefficients, feature count, rows."""
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    icpt = np.asarray(lr.interceptVector.toArray(), dtype=float)
    icpt = icpt - icpt.mean()
    rows = [
        (int(k), float(icpt[k]), *[float(x) for x in coef[k]], int(lr.numFeatures), int(n_rows))
        for k in range(coef.shape[0])
    ]
    try:
        iters = lr.summary.totalIterations
    except Exception:
        iters = None
    log.info("logistic model: classes=%s features=%s iterations=%s coefficients=%s intercepts=%s",
             list(range(coef.shape[0])), lr.numFeatures, iters, coef.tolist(), icpt.tolist())
    schema = "class_label int, intercept double, " + ", ".join(
        f"coef_{i} double" for i in range(coef.shape[1])
    ) + ", n_features int, n_rows bigint"
    return spark.createDataFrame(rows, schema)


def predict_classes(model: PipelineModel, df: DataFrame, features: list[str], key: str,
                    n_classes: int = 3) -> DataFrame:
    """Class probabilities and the most likely class (the smaller on a tie);
    all null for rows with a null feature. Complete and incomplete rows are
    scored separately and unioned, so no join is needed."""
    complete = complete_rows(df, features)
    incomplete = df.where(~_all_present(features))
    probs = vector_to_array(F.col("probability"))
    scored = model.transform(complete).select(
        key,
        F.col("prediction").cast("int").alias("prediction"),
        *[probs[k].alias(f"prob_{k}") for k in range(n_classes)],
    )
    missing = incomplete.select(
        key, F.lit(None).cast("int").alias("prediction"),
        *[F.lit(None).cast("double").alias(f"prob_{k}") for k in range(n_classes)],
    )
    return scored.unionByName(missing)


def _all_present(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def cross_val_predict(df: DataFrame, features: list[str], label: str, key: str, folds: int = 3,
                      seed: int = 42, num_trees: int = 50) -> DataFrame:
    """Out-of-fold probability of label 1 from a random forest.

    fold = MD5 bucket of '<seed>:<key>'. For each fold a forest is trained on
    the other folds only and scores the held-out fold; the folds are unioned.
    """
    rows = complete_rows(df, features).withColumn("fold", hash_bucket(F.col(key), seed, folds))
    rows = rows.withColumn(label, F.col(label).cast("double"))
    assembler = VectorAssembler(inputCols=features, outputCol="features")

    def fit_fold(k: int) -> DataFrame:
        train = rows.where(F.col("fold") != k)
        test = rows.where(F.col("fold") == k)
        forest = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=num_trees, seed=seed)
        model = Pipeline(stages=[assembler, forest]).fit(train)
        return model.transform(test).select(
            key, "fold", F.col(label).cast("int").alias("y"),
            vector_to_array(F.col("probability"))[1].alias("proba"),
        )

    # The fold fits are independent Spark jobs; submitting them together lets
    # the cluster run them side by side.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(fit_fold, range(folds)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
