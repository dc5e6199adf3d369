"""Training data with features as they stood at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timefmt import duration_micros
from stationflow.operators.features import DROPOFF, PICKUP
from stationflow.operators.forecast import net_sign

#: Columns of the training data, and the stored feature and window length behind each.
TRAINING_FEATURES = {
    "pickup_count_5h": ("pickup_count", "5h"),
    "dropoff_count_5h": ("dropoff_count", "5h"),
    "avg_delta_pickup_24h": ("avg_delta_pickup", "24h"),
    "is_peak_station": ("is_peak_station", "all_time"),
}
HOUR = duration_micros("1h")


def point_in_time_training_set(features: DataFrame, events: DataFrame, columns: dict[str, tuple[str, str]] = TRAINING_FEATURES,
                               horizon: str = "3h") -> DataFrame:
    """One row per station and whole hour ``label_time`` that the events cover with the horizon after it.

    Each feature column holds the newest stored value at or before that hour, however old
    (of several at one time, the greatest), so no later value reaches a row; ``label`` is
    the station's net change over the horizon. Hours before a station's first value are left out.

    Stored rows are first reduced to one per station and hour from which they can be used. A
    window then carries values forward over these, and each row is repeated for the hours until
    the next one, so a station costs as many rows as it has hours, whatever its number of events.
    """
    steps, rest = divmod(duration_micros(horizon), HOUR)
    if rest:
        raise ValueError("the horizon must be a whole number of hours")

    hour = F.ceil(F.unix_micros("as_of") / F.lit(HOUR)).alias("hour")
    wanted = {name: (F.col("feature_name") == feature) & (F.col("window_len") == length) for name, (feature, length) in columns.items()}
    any_wanted = F.lit(False)
    for condition in wanted.values():
        any_wanted |= condition
    newest = features.where(any_wanted & F.col("value").isNotNull()).groupBy("station_id", hour).agg(
        *[F.max(F.when(condition, F.struct("as_of", "value"))).alias(name) for name, condition in wanted.items()])

    first, last = events.agg(F.min("ts_iso")).scalar(), events.agg(F.max("ts_iso")).scalar()
    first_hour = F.ceil(F.unix_micros(first) / F.lit(HOUR))
    last_hour = F.floor(F.unix_micros(last) / F.lit(HOUR)) - steps
    by_time = Window.partitionBy("station_id").orderBy("hour")
    carried = newest.select(
        "station_id", *[F.last(F.col(name)["value"], ignorenulls=True).over(by_time).alias(name) for name in columns],
        F.greatest("hour", first_hour).alias("start"), F.least(F.lead("hour").over(by_time) - 1, last_hour).alias("end"))
    rows = carried.where("start <= end").withColumn("hour", F.explode(F.sequence("start", "end"))).drop("start", "end")

    # An hour's net change counts for the labels of the horizon's hours up to it.
    moves = events.where(F.col("kind").isin(PICKUP, DROPOFF)).groupBy(
        "station_id", F.floor(F.unix_micros("ts_iso") / F.lit(HOUR)).alias("moved")).agg(F.sum(net_sign()).alias("net"))
    labels = moves.select("station_id", "net", F.explode(F.sequence(F.col("moved") - (steps - 1), F.col("moved"))).alias("hour"))
    labels = labels.groupBy("station_id", "hour").agg(F.sum("net").alias("label"))
    return rows.join(labels, ["station_id", "hour"], "left").select(
        "station_id", F.timestamp_micros(F.col("hour") * HOUR).alias("label_time"), *columns, F.coalesce("label", F.lit(0)).cast("long").alias("label"))
