"""Evaluation of scored rows: confusion counts, ROC and precision-recall
curves, average precision, areas under the ROC curve, and regression errors.

Curves are built from counts per distinct score. Running sums over scores in
descending order are computed in parallel: a group's distinct scores are cut
into ranges at approximate quantiles, each range gets the totals of the
ranges above it as an offset, and the running sum inside a range is a window
over that range alone. No step puts all of a model's scores in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.sizes import broadcast_if_few

#: Groups whose cut points (a few kilobytes each) are sent to every task.
MOST_BROADCAST = 256


def score_counts(scored: DataFrame, group: str = "model", score: str = "score",
                 label: str = "label") -> DataFrame:
    """Positives and negatives per group and distinct non-null score."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(group, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
    )


def cumulative_counts(per_score: DataFrame, group: str = "model", score: str = "score",
                      buckets: int = 1024) -> DataFrame:
    """Add tp/fp: positives and negatives with score >= this score, and the
    group totals P and N.

    The distinct scores of each group are cut into about ``buckets`` ranges at
    approximate quantiles, so every range holds a similar number of scores
    whatever their distribution (one outlier cannot pack the rest into one
    range). Each range gets the totals of the ranges above it as an offset,
    and the running sum inside a range is a window over that range only.
    """
    probs = [i / buckets for i in range(1, buckets)]
    ranges = per_score.groupBy(group).agg(
        F.percentile_approx(score, probs, 4 * buckets).alias("_cuts"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    # A few groups go to every task, so a group with most scores stays spread.
    ranges = broadcast_if_few(ranges, MOST_BROADCAST)
    # Bucket 0 holds the highest scores; equal scores share a bucket. The cuts
    # are in order: every 32nd narrows the search to the next 31.
    coarse = 32 * F.size(F.filter("_every", lambda c: c < F.col(score)))
    below = coarse + F.size(F.filter(F.slice("_cuts", coarse + 1, F.lit(31)), lambda c: c < F.col(score)))
    b = per_score.join(ranges, group).withColumn("_every", F.filter("_cuts", lambda _, i: i % 32 == 31))
    b = b.withColumn("_bucket", (F.lit(buckets - 1) - below).cast("int"))
    totals = b.groupBy(group, "_bucket").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group, "_bucket",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
    )
    within = (
        Window.partitionBy(group, "_bucket")
        .orderBy(F.col(score).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        b.join(offsets, [group, "_bucket"])
        .withColumn("tp", (F.col("_op") + F.sum("pos").over(within)).cast("bigint"))
        .withColumn("fp", (F.col("_on") + F.sum("neg").over(within)).cast("bigint"))
        .drop("_cuts", "_every", "_bucket", "_op", "_on")
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def roc_curve(scored: DataFrame, group: str = "model") -> DataFrame:
    """False and true positive rates at every distinct score threshold."""
    c = cumulative_counts(score_counts(scored, group), group)
    return c.select(
        group, F.col("score").alias("threshold"), "tp", "fp",
        _ratio(F.col("tp"), F.col("P")).alias("tpr"),
        _ratio(F.col("fp"), F.col("N")).alias("fpr"),
    )


def precision_recall_curve(scored: DataFrame, group: str = "model") -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    c = cumulative_counts(score_counts(scored, group), group)
    return c.select(
        group, F.col("score").alias("threshold"), "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        _ratio(F.col("tp"), F.col("P")).alias("recall"),
    )


def average_precision(scored: DataFrame, group: str = "model") -> DataFrame:
    """Step-wise sum of precision times the recall gained at each threshold,
    without interpolation; null for a group without positives."""
    c = cumulative_counts(score_counts(scored, group), group)
    return c.groupBy(group).agg(
        F.first("P").cast("bigint").alias("n_pos"),
        F.first("N").cast("bigint").alias("n_neg"),
        _ratio(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))), F.first("P")).alias(
            "average_precision"
        ),
    )


def _auc_from_counts(c: DataFrame, group: str) -> DataFrame:
    # Negatives at this score see (tp - pos) positives above them and pos tied.
    pairs = F.col("neg") * (F.col("tp") - F.col("pos")) + F.lit(0.5) * F.col("neg") * F.col("pos")
    return c.groupBy(group).agg(
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.sum(pairs) / (F.first("P").cast("double") * F.first("N"))).alias("auc")
    )


def roc_auc(scored: DataFrame, group: str = "model") -> DataFrame:
    """Exact area under the ROC curve, ties counted as half."""
    return _auc_from_counts(cumulative_counts(score_counts(scored, group), group), group)


def relative_bin(score: Column, bits: int = 20) -> Column:
    """An order-preserving bin of a double with relative width 2**-bits: the
    binary exponent and the top ``bits`` bits of the mantissa. Scores in one
    bin differ by less than one part in 2**bits, whatever the range of the
    other scores, so an outlier cannot widen anyone's bin."""
    mag = F.abs(score)
    exp = F.floor(F.log2(mag))
    frac = F.floor((mag / F.pow(F.lit(2.0), exp) - F.lit(1.0)) * F.lit(float(1 << bits)))
    key = (exp + F.lit(1100)) * F.lit(1 << bits) + frac
    return F.when(score > 0, key).when(score < 0, -key).otherwise(F.lit(0)).cast("double")


def approx_roc_auc(scored: DataFrame, group: str = "model", bits: int = 20) -> DataFrame:
    """Area under the ROC curve over binned scores.

    Each score is replaced by its relative bin (see relative_bin) before the
    per-score counting, so the work after the first, map-side combined
    aggregation is bounded by the number of occupied bins, not by the number
    of distinct scores. Pairs inside one bin count as ties; the error is at
    most half the share of positive-negative pairs closer than one part in
    2**bits, and zero when no two distinct scores are that close.
    """
    s = scored.where(F.col("score").isNotNull()).select(group, relative_bin(F.col("score"), bits).alias("score"), "label")
    return _auc_from_counts(cumulative_counts(score_counts(s, group), group), group)


def confusion_matrix(scored: DataFrame, group: str = "model", threshold: float = 0.5) -> DataFrame:
    """Actual-by-predicted counts and accuracy at a score threshold."""
    s = scored.where(F.col("score").isNotNull())
    pred = (F.col("score") >= threshold).cast("int")
    y = F.col("label")
    out = s.groupBy(group).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
    )
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return out.withColumn("accuracy", (F.col("tp") + F.col("tn")) / total)


def r2_expr(ss_res: Column, ss_tot: Column) -> Column:
    """R squared with the constant-label rule: 1.0 for a perfect fit, else 0.0."""
    return (
        F.when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - ss_res / ss_tot)
    )


def regression_metrics(scored: DataFrame, label: str = "target", prediction: str = "prediction",
                       group: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE and R squared of scored rows, in one aggregation."""
    e = F.col(label) - F.col(prediction)
    n = F.count(F.lit(1))
    ss_res = F.sum(e * e)
    ss_tot = F.var_pop(F.col(label)) * n
    aggs = [
        n.alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r2_expr(ss_res, ss_tot).alias("r2"),
    ]
    if group:
        return scored.groupBy(*group).agg(*aggs)
    return scored.agg(*aggs)
