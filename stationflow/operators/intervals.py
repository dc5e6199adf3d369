"""How certain model metrics are: intervals from a Poisson bootstrap.

In each replicate a row counts as often as a Poisson draw of mean 1 says, which for many
rows is the same as drawing as many rows with replacement. The draws come from a hash of
the row, so the same rows give the same intervals in any order and partitioning, and all
replicates are worked out in one go. Rows with equal score and label need just one draw,
of the mean of their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.metrics import average_precision, regression_metrics, roc_auc, score_counts
from stationflow.functions.sizes import broadcast_if_few

REPLICATES, AT_ONCE = 400, 50
RANGES = 256
RESULT = "model string, metric string, value double, low double, high double"


def uniform(keys: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """A number in [0, 1) for every key (row) and replicate (column), by mixing their bits."""
    x = keys.astype(np.uint64)[:, None] + (replicates.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return (x ^ x >> np.uint64(31)) / 2.0**64


def poisson(means: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Poisson numbers with whole means (a row each) at the given quantiles."""
    out = np.zeros(draws.shape)
    for mean in np.unique(means[means > 0]):
        reach = 10 * np.sqrt(mean) + 20
        values = np.arange(max(0, int(mean - reach)), int(mean + reach))
        logs = np.concatenate([[0.0], np.cumsum(np.log(mean / values[1:]))])
        chances = np.cumsum(np.exp(logs - logs.max()))
        here = means == mean
        out[here] = values[np.minimum(np.searchsorted(chances / chances[-1], draws[here], side="right"), len(values) - 1)]
    return out


def _counts(part: pd.DataFrame, replicates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Resampled positives and negatives of each score (row) and replicate (column)."""
    keys = part["key"].to_numpy()
    return tuple(poisson(part[side].to_numpy(), uniform(keys ^ salt, replicates)) for side, salt in (("pos", 0), ("neg", 0x5DEECE66D)))


def _totals(part: pd.DataFrame) -> pd.DataFrame:
    pos, neg = (np.concatenate(sides) for sides in zip(*(
        [c.sum(axis=0) for c in _counts(part, np.arange(at, at + AT_ONCE))] for at in range(0, REPLICATES, AT_ONCE))))
    return pd.DataFrame({"model": part["model"].iloc[0], "range": part["range"].iloc[0], "replicate": np.arange(REPLICATES), "pos": pos, "neg": neg})


def _areas(part: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The range's share of both areas, given what lies above it in each replicate."""
    part, above = part.sort_values("score", ascending=False), above.sort_values("replicate")
    out = []
    for at in range(0, REPLICATES, AT_ONCE):
        pos, neg = _counts(part, np.arange(at, at + AT_ONCE))
        tp = pos.cumsum(axis=0) + above["pos_above"].to_numpy()[at:at + AT_ONCE]
        fp = neg.cumsum(axis=0) + above["neg_above"].to_numpy()[at:at + AT_ONCE]
        out.append(np.stack([(neg * (tp - pos / 2)).sum(axis=0), (pos * tp / np.maximum(tp + fp, 1)).sum(axis=0), pos.sum(axis=0), neg.sum(axis=0)]))
    pairs, steps, pos, neg = np.concatenate(out, axis=1)
    return pd.DataFrame({"model": part["model"].iloc[0], "replicate": np.arange(REPLICATES), "pairs": pairs, "steps": steps, "pos": pos, "neg": neg})


def _intervals(replicates: DataFrame) -> DataFrame:
    """model, metric, low and high of the replicates' values; undefined ones don't count."""
    ends = F.percentile("value", F.array(F.lit(0.025), F.lit(0.975)))
    return replicates.groupBy("model", "metric").agg(ends.alias("ends")).select("model", "metric", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))


def classifier_intervals(scored: DataFrame) -> DataFrame:
    """ROC area and average precision of each model with rows of both labels, and their 95 % intervals.

    The scores of a model are cut into ranges. A first step adds up each range, a second one
    works out its part of the curves with what lies above it, so no task sees a whole curve.
    """
    counts = score_counts(scored, "model").where("pos > 0 OR neg > 0")
    cuts = counts.groupBy("model").agg(F.percentile_approx("score", [i / RANGES for i in range(1, RANGES)], 4 * RANGES).alias("cuts"))
    ranges = counts.join(broadcast_if_few(cuts, RANGES), "model").select(
        "model", "score", "pos", "neg", F.xxhash64("model", "score").alias("key"), F.size(F.filter("cuts", lambda c: c < F.col("score"))).alias("range"))

    totals = ranges.groupBy("model", "range").applyInPandas(_totals, "model string, range int, replicate int, pos double, neg double")
    higher = Window.partitionBy("model", "replicate").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    above = totals.select("model", "range", "replicate", *[F.coalesce(F.sum(s).over(higher), F.lit(0.0)).alias(f"{s}_above") for s in ("pos", "neg")])
    areas = ranges.groupBy("model", "range").cogroup(above.groupBy("model", "range")).applyInPandas(
        _areas, "model string, replicate int, pairs double, steps double, pos double, neg double")
    sums = areas.groupBy("model", "replicate").agg(*[F.sum(c).alias(c) for c in ("pairs", "steps", "pos", "neg")])
    values = F.array(F.struct(F.lit("roc_auc").alias("metric"), F.try_divide("pairs", F.col("pos") * F.col("neg")).alias("value")),
                     F.struct(F.lit("average_precision").alias("metric"), F.try_divide("steps", "pos").alias("value")))
    ends = _intervals(sums.select("model", F.inline(values)))

    exact = roc_auc(scored).where("auc IS NOT NULL").join(average_precision(scored), "model").select("model", F.inline(F.array(
        F.struct(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value")),
        F.struct(F.lit("average_precision").alias("metric"), F.col("average_precision").alias("value")))))
    return exact.join(ends, ["model", "metric"])


def r2_interval(scored: DataFrame, key: str, model: str = "linear", label: str = "target", prediction: str = "prediction") -> DataFrame:
    """R squared of scored rows, which ``key`` tells apart, and its 95 % interval; no row for fewer than two rows."""
    middle = scored.agg(F.avg(label)).scalar()
    rows = scored.select(F.xxhash64(key).alias("key"), (F.col(label) - middle).alias("y"), (F.col(label) - F.col(prediction)).alias("e"))
    names = ["n", "y", "yy", "ee"]

    def add(batches):
        sums = np.zeros((len(names), REPLICATES))
        for batch in batches:
            y, e = batch["y"].to_numpy(), batch["e"].to_numpy()
            values = np.stack([np.ones(len(y)), y, y * y, e * e])
            for at in range(0, REPLICATES, AT_ONCE):
                times = poisson(np.ones(len(y)), uniform(batch["key"].to_numpy(), np.arange(at, at + AT_ONCE)))
                sums[:, at:at + AT_ONCE] += values @ times
        yield pd.DataFrame({"replicate": np.arange(REPLICATES), **dict(zip(names, sums))})

    sums = rows.mapInPandas(add, "replicate int, n double, y double, yy double, ee double").groupBy("replicate").agg(
        *[F.sum(name).alias(name) for name in names])
    total = F.col("yy") - F.col("y") * F.col("y") / F.col("n")
    value = F.when((F.col("n") > 0) & (total > 1e-9 * F.col("yy")), 1 - F.col("ee") / total)
    ends = _intervals(sums.select(F.lit(model).alias("model"), F.lit("r2").alias("metric"), value.alias("value")))
    exact = regression_metrics(scored, label, prediction).where("n > 1").select(F.lit("r2").alias("metric"), F.col("r2").alias("value"))
    return exact.join(ends, "metric").select("model", "metric", "value", "low", "high")
