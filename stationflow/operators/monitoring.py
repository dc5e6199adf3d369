"""Reports that show when sensors, messages or features change: silent stations, new fields and types, shifted values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timefmt import day_of_instant_before
from stationflow.operators.ingest import parse_json
from stationflow.operators.metrics import cumulative_counts
from stationflow.schemas import RAW_EVENT_COLUMNS
from stationflow.session import accept_repeated_keys


def event_gaps(events: DataFrame) -> DataFrame:
    """Pauses in microseconds between a station's successive event times, by the UTC date on which each ends.

    The time from a station's last event to the newest of all is a pause too. A busy station is
    spread over its days; each day's first event looks back through the days' first and last times.
    """
    times = events.select("station_id", F.unix_micros("ts_iso").alias("at"), F.to_date("ts_iso").alias("day"))
    in_day = Window.partitionBy("station_id", "day").orderBy("at")
    within = times.select("station_id", "day", (F.col("at") - F.lag("at").over(in_day)).alias("gap"))

    days = times.groupBy("station_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    newest = events.agg(F.max("ts_iso")).scalar()
    ends = days.select("station_id", "day", (F.col("first") - F.lag("last").over(by_day)).alias("before"),
                       F.when(F.isnull(F.lead("day").over(by_day)), F.unix_micros(newest) - F.col("last")).alias("after"))
    sides = F.array(F.struct("day", F.col("before").alias("gap")), F.struct(F.to_date(newest).alias("day"), F.col("after").alias("gap")))
    between = ends.select("station_id", F.inline(sides))
    return within.unionByName(between).where("gap > 0")


def silence_alarms(events: DataFrame, days: int = 7, quantile: float = 0.99, factor: float = 2.0, k: int = 4000) -> DataFrame:
    """Per station and day: n_gaps, usual_gap_us (the quantile of the pauses of the ``days`` before) and
    n_alarms (the day's pauses longer than ``factor`` times that).

    Each day's pauses are summarised once in a KLL sketch, and a day's view back merges the sketches of
    the days before it instead of reading their events again. With k = 4000 a rank is off by about 0.1 %.
    """
    gaps = event_gaps(events)
    sketches = gaps.groupBy("station_id", "day").agg(F.kll_sketch_agg_bigint("gap", k).alias("sketch"))
    seen_from = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    usual = sketches.select("station_id", "sketch", seen_from.alias("day")).groupBy("station_id", "day").agg(
        F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    usual = usual.select("station_id", "day", F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias("usual_gap_us"))
    return gaps.join(usual, ["station_id", "day"]).groupBy("station_id", "day").agg(
        F.count("*").alias("n_gaps"), F.first("usual_gap_us").alias("usual_gap_us"),
        F.count_if(F.col("gap") > factor * F.col("usual_gap_us")).alias("n_alarms"))


def message_schema_report(messages: DataFrame, known: list[str] = RAW_EVENT_COLUMNS) -> DataFrame:
    """Per day of arrival, top-level field and JSON type: how many messages carry it, whether ingestion
    reads the field, and whether no earlier day has it with this type. Copies of a message count once."""
    spark = messages.sparkSession
    accept_repeated_keys(spark)
    objects = messages.where(F.col("value").rlike(r"^\s*\{")).select(
        "msg_id", F.to_date("publish_ts").alias("publish_date"), parse_json(F.col("value")).alias("doc"),
        F.from_json("value", "map<string,string>").alias("texts")).where("doc IS NOT NULL")
    fields = objects.lateralJoin(spark.tvf.variant_explode(F.col("doc").outer()))

    kind = F.schema_of_variant("value")
    # A number's type loses whether it was written with a point; its text keeps that.
    whole = F.coalesce(F.try_element_at("texts", "key").rlike(r"^-?\d+$"), kind == "BIGINT")
    json_type = (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(whole, "integer").otherwise("decimal"))
    per_message = fields.select("msg_id", "publish_date", F.col("key").alias("field"), json_type.alias("json_type")).distinct()
    counts = per_message.groupBy("publish_date", "field", "json_type").agg(F.count("*").alias("n_messages"))
    earlier = Window.partitionBy("field", "json_type").orderBy("publish_date")
    return counts.select("publish_date", "field", "json_type", "n_messages", F.col("field").isin(known).alias("is_known"),
                         (F.row_number().over(earlier) == 1).alias("is_new"))


def feature_drift(features: DataFrame, days: int = 7) -> DataFrame:
    """Per feature, window length and day: how far the day's values have shifted from those of the ``days`` before.

    ``drift`` is the Kolmogorov-Smirnov distance, the greatest difference between the two sets' shares of
    values up to any number. Equal values are counted before each day's counts are given to the days that
    look back on it, and the shares are summed over ranges of values, so no task holds a feature's whole day.
    A day without values, or with none before it, has no row; null and NaN values don't count.
    """
    counts = features.where("value IS NOT NULL AND NOT isnan(value)").groupBy("feature_name", "window_len", day_of_instant_before(F.col("as_of")).alias("day"), "value").agg(F.count("*").alias("n"))
    seen_from = counts.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days))))
    of_day = F.struct("feature_name", "window_len", F.date_add("day", F.col("back")).alias("day")).alias("of")
    both = seen_from.groupBy(of_day, "value").agg(
        F.sum(F.when(F.col("back") == 0, F.col("n")).otherwise(0)).alias("pos"), F.sum(F.when(F.col("back") > 0, F.col("n")).otherwise(0)).alias("neg"))
    shares = cumulative_counts(both, "of", "value").where("P > 0 AND N > 0")
    return shares.groupBy("of").agg(
        F.first("P").alias("n_day"), F.first("N").alias("n_before"), F.max(F.abs(F.col("tp") / F.col("P") - F.col("fp") / F.col("N"))).alias("drift"),
    ).select("of.*", "n_day", "n_before", "drift")
