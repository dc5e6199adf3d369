"""Training rows from the feature and event streams, each as soon as its label is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.timefmt import duration_micros, spark_interval
from stationflow.operators.features import DROPOFF, PICKUP
from stationflow.operators.forecast import net_sign
from stationflow.schemas import FEATURE
from stationflow.session import ensure_utc
from stationflow.streaming.features import read_event_stream


def labelled_features(features: DataFrame, events: DataFrame, lateness: str = "48h", window_len: str = "5h",
                      names: tuple[str, str] = ("pickup_count", "dropoff_count"), horizon: str = "1h") -> DataFrame:
    """Streams of feature rows and raw events -> station_id, as_of, both features, label.

    Both sides carry a watermark, so Spark keeps a feature row until no event of its horizon can
    still arrive, then gives its row once. The join goes by station and horizon-long bucket of time,
    which spreads a busy station. Rows later than ``lateness`` don't count.
    """
    step = duration_micros(horizon)
    columns = [f"{name}_{window_len}" for name in names]
    wide = features.where((F.col("window_len") == window_len) & F.col("feature_name").isin(*names)).withWatermark("as_of", spark_interval(lateness))
    wide = wide.groupBy("station_id", "as_of").agg(
        *[F.max(F.when(F.col("feature_name") == name, F.col("value"))).alias(column) for name, column in zip(names, columns)])
    first = F.floor(F.unix_micros("as_of") / F.lit(step))
    wide = wide.withColumn("bucket", F.explode(F.array(first, first + 1))).alias("f")

    moves = events.where(F.col("kind").isin(PICKUP, DROPOFF)).withWatermark("ts_iso", spark_interval(lateness)).select(
        "station_id", "ts_iso", net_sign().alias("net"), F.floor(F.unix_micros("ts_iso") / F.lit(step)).alias("bucket")).alias("e")
    joined = wide.join(moves, F.expr(
        f"f.station_id = e.station_id AND f.bucket = e.bucket AND e.ts_iso >= f.as_of AND e.ts_iso < f.as_of + INTERVAL {spark_interval(horizon)}"), "left")
    return joined.select("f.station_id", "f.as_of", *columns, "net").groupBy("station_id", "as_of", *columns).agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("long").alias("label"))


def stream_training_set(spark: SparkSession, features_source: str, events_source: str, output: str, checkpoint: str, lateness: str = "48h",
                        max_files_per_trigger: int | None = None, drain: bool = True):
    """Append the training rows whose labels are complete to ``output``, each once across stops and restarts."""
    ensure_utc(spark)
    reader = spark.readStream.schema(FEATURE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = labelled_features(reader.parquet(features_source), read_event_stream(spark, events_source, max_files_per_trigger=max_files_per_trigger), lateness)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if drain:
        writer = writer.trigger(availableNow=True)
    query = writer.start(output)
    if drain:
        query.awaitTermination()
    return query
