"""Named jobs over a folder of stored tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
Parameters that a scheduler would pass (run times, thresholds) are fixed here
to the values of the documented runs; the operators they call take them as
arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.sizes import broadcast_if_few
from stationflow.operators import asof, balance
from stationflow.operators import features as feat
from stationflow.operators import ingest, intervals, metrics, models, monitoring, store
from stationflow.plans import backtest, busy, demand
from stationflow.plans import forecast as forecast_job
from stationflow.plans import ingest as ingest_jobs
from stationflow.plans import training
from stationflow.schemas import FEATURE
from stationflow.session import fresh_dir
from stationflow.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ride_events")


def _features(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_features")


# --- windowed features -------------------------------------------------------

def station_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per station per 30 minutes and dropoffs per hour, as tall rows."""
    return feat.station_features(_events(spark, root))


def pickup_count_30m(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per station in epoch-aligned half-open 30-minute windows, as feature rows."""
    return feat.pickup_count_30m(_events(spark, root))


def dropoff_count_60m(spark: SparkSession, root: str) -> DataFrame:
    """Dropoffs per station in epoch-aligned half-open 60-minute windows, as feature rows."""
    return feat.dropoff_count_60m(_events(spark, root))


TRAILING_AS_OF = "2026-03-09T12:00:00Z"


def trailing_count_features(spark: SparkSession, root: str) -> DataFrame:
    """Five-hour trailing pickup and dropoff counts per station at noon."""
    return feat.trailing_count_features(_events(spark, root), TRAILING_AS_OF, "5h")


def trailing_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff counts per station over the two hours before 18:00 on 2026-03-09, as two columns."""
    return feat.trailing_counts_wide(_events(spark, root), "2026-03-09T18:00:00Z", "2h")


def backfill_trailing_features(spark: SparkSession, root: str) -> DataFrame:
    """What the five-hour trailing count job would have written at every 30-minute tick of the history."""
    return feat.backfill_trailing_features(_events(spark, root), "5h", "30m")


def avg_delta_feature(spark: SparkSession, root: str) -> DataFrame:
    """Mean delta of each station's pickups over the 24 hours before 2026-03-10."""
    return feat.avg_delta_feature(_events(spark, root), "2026-03-10T00:00:00Z", "24h")


def peak_station_feature(spark: SparkSession, root: str) -> DataFrame:
    """1.0 for stations whose event count before 2026-03-16 reaches the exact 0.9 quantile, else 0.0."""
    return feat.peak_station_feature(_events(spark, root), "2026-03-16T00:00:00Z", 0.9)


def approx_peak_station_feature(spark: SparkSession, root: str) -> DataFrame:
    """The peak-station flag with an approximate 0.9 quantile, for histories too large for an exact one."""
    return feat.peak_station_feature(_events(spark, root), "2026-03-16T00:00:00Z", 0.9, approximate=True)


def busy_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose daily events reach the 0.9 quantile of the week before: the first week in one run, the second in another."""
    events, kept = _events(spark, root), fresh_dir(spark, "busy_stations")
    weeks = [busy.flag_busy_stations(spark, events, kept, dt.date(2026, 3, first), dt.date(2026, 3, last)) for first, last in ((2, 8), (9, 15))]
    return weeks[0].union(weeks[1])


def station_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Dropoffs minus pickups per station and hour: the forecast target."""
    return feat.station_net_change(_events(spark, root), "1h")


def dock_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Running bike balance of every station, checked against its number of docks."""
    return balance.dock_occupancy(_events(spark, root), read_table(spark, root, "stations"))


def plan_bike_moves(spark: SparkSession, root: str) -> DataFrame:
    """Nightly list of bike moves within each city, from stations that gained bikes to stations that lost them."""
    return balance.bike_moves(_events(spark, root), read_table(spark, root, "stations"))


def backtest_city_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Errors of a net-change model per city, trained and tried anew every midnight of the history."""
    return backtest.backtest_city_forecasts(_events(spark, root), read_table(spark, root, "stations"), fresh_dir(spark, "backtest"))


# --- feature store reads ------------------------------------------------------

def merge_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows after a keyed merge of the tumbling features of all events."""
    return store.merge_features(_features(spark, root), feat.station_features(_events(spark, root))).drop("_merge")


def reconcile_features(spark: SparkSession, root: str) -> DataFrame:
    """Where the stored tumbling features disagree with the raw events."""
    tumbling = "(feature_name = 'pickup_count' AND window_len = '30m') OR (feature_name = 'dropoff_count' AND window_len = '60m')"
    return store.reconcile_features(_features(spark, root).where(tumbling), feat.station_features(_events(spark, root)))


def latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored row for each station, feature and window length."""
    return store.latest_features(_features(spark, root))


def pivot_latest_features(spark: SparkSession, root: str) -> DataFrame:
    """Each station's newest five-hour pickup and dropoff counts as columns."""
    return store.pivot_latest_features(_features(spark, root), ["pickup_count", "dropoff_count"], "5h")


def pivot_features_at(spark: SparkSession, root: str) -> DataFrame:
    """Five-hour pickup and dropoff counts of every station at noon on 2026-03-09, as columns."""
    return store.pivot_features(
        _features(spark, root), ["pickup_count", "dropoff_count"], "5h", TRAILING_AS_OF
    )


def lookup_station_features(spark: SparkSession, root: str) -> DataFrame:
    """All stored feature rows of the busiest station with window length 5h."""
    return store.lookup_features(_features(spark, root), "B_0000000", "5h")


def feature_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored feature rows, newest first."""
    return store.feature_history(_features(spark, root))


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest raw events by event time."""
    return store.latest_events(_events(spark, root), 10)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any five raw events, for a quick look."""
    return store.preview(_events(spark, root), 5)


def expire_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored feature rows younger than 14 days at 2026-03-20."""
    return store.expire_audit_rows(_features(spark, root), "2026-03-20T00:00:00Z", 14)


def count_day_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events per event_date partition, for the run log."""
    return store.count_day_events(_events(spark, root))


def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column names of the hand-off rows."""
    return store.profile_dataset(read_table(spark, root, "handoff_rows"))


# --- ingestion ------------------------------------------------------------------

def quarantine_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message that validation rejects, with the first reason it fails."""
    parsed = ingest.parse_events(read_table(spark, root, "event_messages"))
    _, rejected = ingest.split_invalid_events(parsed)
    return rejected.select("msg_id", "publish_ts", "value", "reject_reason")


def message_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and value types the messages carry per day, and which of them are new."""
    return monitoring.message_schema_report(read_table(spark, root, "event_messages"))


def sensor_silence_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day, the pauses more than twice as long as usual in the week before."""
    return monitoring.silence_alarms(_events(spark, root))


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's stored values have shifted from the week before, per day."""
    return monitoring.feature_drift(_features(spark, root))


def arrival_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """How late events reach the broker, per event day."""
    return ingest.arrival_delays(read_table(spark, root, "event_messages"))


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Each pushed envelope's message text, or null with bad_base64 or bad_utf8."""
    decoded = ingest.decode_envelope(read_table(spark, root, "event_envelopes"))
    return decoded.select("delivery_id", "text", "reason")


def replay_events_as_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw events encoded back into wire JSON messages."""
    return ingest.encode_events(_events(spark, root))


def filter_delimited_lines(spark: SparkSession, root: str) -> DataFrame:
    """Debug lines of the raw events whose fifth comma-separated field is exactly 'pickup'."""
    return ingest.filter_delimited(ingest.debug_lines(_events(spark, root)), 4, "pickup")


def api_reply_people_lines(spark: SparkSession, root: str) -> DataFrame:
    """One greeting line per person listed in the successful stored web-service replies."""
    return ingest.explode_people(read_table(spark, root, "api_replies"))


# --- models and metrics ---------------------------------------------------------

REGRESSION_FEATURES = ["feature_a", "feature_b", "feature_c"]


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_scores")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual-by-predicted counts and accuracy of each classifier at threshold 0.5."""
    return metrics.confusion_matrix(_scores(spark, root)).select("model", "tn", "fp", "fn", "tp", "accuracy")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """True and false positive rates of each classifier at every distinct score."""
    return metrics.roc_curve(_scores(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each classifier at every distinct score."""
    return metrics.precision_recall_curve(_scores(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of each classifier, the step-wise sum over its precision-recall curve."""
    return metrics.average_precision(_scores(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under each classifier's ROC curve, ties counted as half."""
    return metrics.roc_auc(_scores(spark, root))


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under each classifier's ROC curve over a fixed score histogram."""
    return metrics.approx_roc_auc(_scores(spark, root))


def _regression(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "regression_rows")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 80/20 split of the regression rows by MD5 of their id."""
    return models.train_test_split(_regression(spark, root), "row_id").select("row_id", "is_test")


def _split_complete(spark: SparkSession, root: str) -> DataFrame:
    rows = models.complete_rows(_regression(spark, root), REGRESSION_FEATURES + ["target"])
    return models.train_test_split(rows, "row_id")


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of target on the three features over the training rows."""
    train = _split_complete(spark, root).where(~F.col("is_test"))
    model = models.fit_linear_model(train, REGRESSION_FEATURES)
    p = models.linear_params(model, REGRESSION_FEATURES)
    scored = models.score_linear(model, train)
    return scored.agg(
        F.count(F.lit(1)).alias("n_train"),
        models.r2_score(scored).alias("r2_train"),
    ).select(
        "n_train",
        F.lit(p.intercept).alias("intercept"),
        *[F.lit(c).alias(f"coef_{f[-1]}") for f, c in zip(p.features, p.coefficients)],
        "r2_train",
    )


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MAE, RMSE and R squared of the least-squares model."""
    rows = _split_complete(spark, root)
    model = models.fit_linear_model(rows.where(~F.col("is_test")), REGRESSION_FEATURES)
    scored = models.score_linear(model, rows.where(F.col("is_test")))
    return metrics.regression_metrics(scored).select(
        F.col("n").alias("n_test"), "mae", "rmse", "r2"
    )


def metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % intervals for each classifier's ROC area and average precision and the linear model's R squared."""
    rows = _split_complete(spark, root)
    model = models.fit_linear_model(rows.where(~F.col("is_test")), REGRESSION_FEATURES)
    scored = models.score_linear(model, rows.where(F.col("is_test")))
    return intervals.classifier_intervals(_scores(spark, root)).unionByName(intervals.r2_interval(scored, "row_id"))


def _city_models(spark: SparkSession, root: str) -> DataFrame:
    rows = models.train_test_split(_regression(spark, root), "row_id")
    return models.fit_linear_by_group(rows, "city_id", REGRESSION_FEATURES, held_out="is_test", min_rows=4)


def fit_per_city(spark: SparkSession, root: str) -> DataFrame:
    """One least-squares model per city, the global model where a city's
    training rows cannot determine one; R squared on the city's test rows."""
    return _city_models(spark, root).select(
        "city_id", "n_train", "intercept",
        *[F.col(f"coef_{f}").alias(f"coef_{f[-1]}") for f in REGRESSION_FEATURES],
        "r2_test", "used_global",
    )


def score_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Score rows lacking a target with their city's model."""
    todo = _regression(spark, root).where(F.col("target").isNull())
    scored = todo.join(broadcast_if_few(_city_models(spark, root), 100_000), "city_id", "left")
    return scored.select("row_id", "city_id", models.predict_with(scored, REGRESSION_FEATURES).alias("prediction"))


# --- stored tables ---------------------------------------------------------------------


# --- ingestion and file jobs -------------------------------------------------------------

def ingest_pushed_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Decode and validate pushed envelopes; valid events go to a fresh raw
    table, bad ones to its quarantine. Returns the raw table's rows."""
    base = fresh_dir(spark, "pushed")
    ingest_jobs.ingest_envelopes(
        spark, read_table(spark, root, "event_envelopes"), f"{base}/raw_events", f"{base}/quarantine"
    )
    return ingest_jobs.read_raw_events(spark, f"{base}/raw_events")


def debug_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw events written as comma-joined debug lines and read back."""
    return ingest_jobs.debug_event_lines(spark, _events(spark, root), fresh_dir(spark, "debug_lines"))


def csv_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Hand-off rows written as CSV by a producer and read back by a consumer."""
    return ingest_jobs.csv_handoff(spark, read_table(spark, root, "handoff_rows"), fresh_dir(spark, "handoff"))


# --- classifiers and the training workflow ------------------------------------------------

CLASS_FEATURES = ["x0", "x1"]
RUN_TS = dt.datetime(2026, 3, 16, 0, 0, tzinfo=dt.timezone.utc)


def _class_model(spark: SparkSession, root: str):
    samples = read_table(spark, root, "class_samples")
    model, n = models.fit_logistic(samples, CLASS_FEATURES, "label", C=1e5)
    return samples, model, n


def train_class_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Three-class logistic regression on two measurements with a very weak
    L2 penalty; the model is saved under its environment, and its parameters
    are returned one row per class."""
    _, model, n = _class_model(spark, root)
    model.write().overwrite().save(f"{fresh_dir(spark, 'models')}/dev/class_logistic")
    summary = models.logistic_summary(model, n, spark)
    return summary.withColumnRenamed("coef_0", "coef_x0").withColumnRenamed("coef_1", "coef_x1")


def predict_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and the predicted class of every sample."""
    samples, model, _ = _class_model(spark, root)
    return models.predict_classes(model, samples, CLASS_FEATURES, "sample_id", 3)


def cross_val_predict(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold probabilities of class 1 against the rest from a 50-tree
    random forest over three MD5 folds."""
    samples = read_table(spark, root, "class_samples").withColumn("y", (F.col("label") == 1).cast("int"))
    return models.cross_val_predict(samples, CLASS_FEATURES, "y", "sample_id", folds=3, seed=42, num_trees=50)


def train_select_publish(spark: SparkSession, root: str) -> DataFrame:
    """Fit two candidate linear models, publish the one with the best held-out R squared."""
    return training.train_select_publish(spark, _regression(spark, root), fresh_dir(spark, "training"), RUN_TS)


def batch_predict_regression(spark: SparkSession, root: str) -> DataFrame:
    """Publish the winning model, then score the rows lacking a target with
    the model loaded back from its published path."""
    base = fresh_dir(spark, "training")
    training.train_select_publish(spark, _regression(spark, root), base, RUN_TS)
    return training.batch_predict(spark, base, _regression(spark, root))


# --- forecasting --------------------------------------------------------------------------


def point_in_time_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every station and hour with the features as they stood then and the next three hours' net change."""
    return asof.point_in_time_training_set(_features(spark, root), _events(spark, root))


def forecast_station_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and dropoffs per station and hour of each six-hour shift, forecast three times a day for a week."""
    first = dt.datetime(2026, 3, 9, 4, tzinfo=dt.timezone.utc)
    times = [first + dt.timedelta(days=day, hours=hour) for day in range(7) for hour in (0, 6, 12)]
    return demand.forecast_station_demand(spark, _events(spark, root), read_table(spark, root, "stations"), fresh_dir(spark, "demand_run"),
                                          times, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))


def forecast_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Nightly forecast at 2026-03-15 00:00 UTC of each station's net change
    over the next three hours, written as Avro and read back."""
    as_of = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    out = forecast_job.forecast_net_change(
        spark, _events(spark, root), read_table(spark, root, "stations"), fresh_dir(spark, "forecast"), as_of
    )
    return out.select("station_id", "net_change", "prediction_time")


def quarantine_invalid_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every pushed envelope that ingestion rejects, with the first reason."""
    checked = ingest_jobs.validate_envelopes(read_table(spark, root, "event_envelopes"))
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "delivery_id", "received_ts", "data", "reject_reason"
    )
