"""Windowed station features.

Events are rows of the raw event table (station_id, city_id, ts_iso, kind, ...).
Feature rows follow the tall feature table: one row per station, feature name,
window length and ``as_of`` (the window end), with a float value. ``kind`` is
matched exactly: 'Pickup' or 'dropoff ' are neither pickups nor dropoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timefmt import (
    day_of_instant_before,
    duration_micros,
    spark_interval,
    window_end,
)
from stationflow.schemas import FEATURE_COLUMNS

PICKUP = "pickup"
DROPOFF = "dropoff"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts_literal(value: dt.datetime | str) -> Column:
    """A UTC instant literal from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def feature_rows(df: DataFrame, name: str | Column, window_len: str, value: Column,
                 as_of: Column) -> DataFrame:
    """Shape aggregates into tall feature rows (the table's column order)."""
    name_col = F.lit(name) if isinstance(name, str) else name
    return df.select(
        F.col("city_id").cast("string").alias("city_id"),
        F.col("station_id"),
        name_col.alias("feature_name"),
        F.lit(window_len).alias("window_len"),
        value.cast("double").alias("value"),
        as_of.alias("as_of"),
        day_of_instant_before(as_of).alias("event_date"),
    )


def measures_with_city(df: DataFrame, keys: list, measures: dict[str, Column]) -> DataFrame:
    """Additive measures per group plus the greatest non-null city_id.

    ``max`` over a string keeps a variable-length buffer, which forces a
    sort-based aggregation over every input row. So the measures are first
    summed per (keys, city_id) with hash aggregation (partial aggregation runs
    before the shuffle), and only those few rows per group are then folded
    into the sums and the greatest city.
    """
    names = list(measures)
    per_city = df.groupBy(*keys, "city_id").agg(*[measures[n].alias(n) for n in names])
    return per_city.groupBy(*keys).agg(
        *[F.sum(n).alias(n) for n in names], F.max("city_id").alias("city_id")
    )


def tumbling_count(events: DataFrame, kind: str, length: str, feature_name: str) -> DataFrame:
    """Rows of one kind per station in epoch-aligned half-open windows.

    Sparse: a window without such a row gives no feature row. ``delta`` is
    ignored and repeated rows count each time. city_id is the greatest
    non-null city among the counted rows.
    """
    rows = events.where(F.col("kind") == F.lit(kind)).select(
        "station_id", "city_id", window_end(F.col("ts_iso"), length).alias("as_of")
    )
    counts = measures_with_city(rows, ["station_id", "as_of"], {"n": F.count(F.lit(1))})
    return feature_rows(counts, feature_name, length, F.col("n"), F.col("as_of"))


def pickup_count_30m(events: DataFrame) -> DataFrame:
    """Pickups per station per 30-minute window."""
    return tumbling_count(events, PICKUP, "30m", "pickup_count")


def dropoff_count_60m(events: DataFrame) -> DataFrame:
    """Dropoffs per station per 60-minute window."""
    return tumbling_count(events, DROPOFF, "60m", "dropoff_count")


def station_features(events: DataFrame, pickup_len: str = "30m", dropoff_len: str = "60m",
                     by: list[str] | None = None) -> DataFrame:
    """The tumbling feature set: pickups per 30 minutes and dropoffs per hour.

    Both counts come out of one scan and one aggregation: the window length is
    chosen per row by its kind, so the events are shuffled once instead of once
    per feature. Partial aggregation runs before the shuffle, so a busy station
    sends one partial count per window and task, not its rows. ``by`` adds
    grouping columns of the events (kept in front of the output), e.g. the
    partition day a row was read from.
    """
    by = by or []
    kind = F.col("kind")
    is_pickup = kind == F.lit(PICKUP)
    as_of = F.when(is_pickup, window_end(F.col("ts_iso"), pickup_len)).otherwise(
        window_end(F.col("ts_iso"), dropoff_len)
    )
    rows = events.where(kind.isin(PICKUP, DROPOFF)).select(
        *by, "station_id", "city_id", is_pickup.alias("is_pickup"), as_of.alias("as_of")
    )
    counts = measures_with_city(rows, [*by, "station_id", "is_pickup", "as_of"], {"n": F.count(F.lit(1))})
    name = F.when(F.col("is_pickup"), F.lit("pickup_count")).otherwise(F.lit("dropoff_count"))
    length = F.when(F.col("is_pickup"), F.lit(pickup_len)).otherwise(F.lit(dropoff_len))
    return counts.select(
        *by,
        F.col("city_id"),
        F.col("station_id"),
        name.alias("feature_name"),
        length.alias("window_len"),
        F.col("n").cast("double").alias("value"),
        F.col("as_of"),
        day_of_instant_before(F.col("as_of")).alias("event_date"),
    )


def union_features(*frames: DataFrame) -> DataFrame:
    """Bag union of feature sets, matched by column name."""
    out = frames[0].select(FEATURE_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(FEATURE_COLUMNS))
    return out


def filter_trailing(events: DataFrame, as_of: Column, length: str,
                    date_slack_days: int | None = None) -> DataFrame:
    """Events in [as_of - length, as_of). The bounds reach the Parquet scan as
    pushed filters on ts_iso, so row groups outside the range are skipped.

    On a raw table partitioned by event_date, ``date_slack_days`` also prunes
    whole partitions: only days within that many days of the range are
    listed. Use it only where event_date is known to lie within the slack of
    the event time's date; by default no such assumption is made.
    """
    start = F.timestamp_micros(F.unix_micros(as_of) - F.lit(duration_micros(length)))
    rows = events.where((F.col("ts_iso") >= start) & (F.col("ts_iso") < as_of))
    if date_slack_days is not None:
        first = F.date_sub(F.to_date(start), date_slack_days)
        last = F.date_add(F.to_date(as_of), date_slack_days)
        rows = rows.where(F.col("event_date").between(first, last))
    return rows


def _trailing_counts(events: DataFrame, as_of: Column, length: str,
                     date_slack_days: int | None = None) -> DataFrame:
    return measures_with_city(
        filter_trailing(events, as_of, length, date_slack_days),
        ["station_id"],
        {
            "pickup_count": F.count_if(F.col("kind") == F.lit(PICKUP)),
            "dropoff_count": F.count_if(F.col("kind") == F.lit(DROPOFF)),
        },
    )


def trailing_counts_wide(events: DataFrame, as_of: dt.datetime | str, length: str = "2h",
                         date_slack_days: int | None = None) -> DataFrame:
    """Pickups and dropoffs per station over [as_of - length, as_of), as two
    columns; a station with any row in range appears, with zeros kept."""
    t = ts_literal(as_of)
    return _trailing_counts(events, t, length, date_slack_days).select(
        "station_id", "pickup_count", "dropoff_count", t.alias("computed_at")
    )


def counts_to_feature_rows(df: DataFrame, window_len: str, as_of: Column) -> DataFrame:
    """Two tall rows (pickup_count, dropoff_count) per station row."""
    tall = df.select(
        "station_id",
        "city_id",
        as_of.alias("as_of"),
        F.explode(
            F.array(
                F.struct(F.lit("pickup_count").alias("name"), F.col("pickup_count").alias("n")),
                F.struct(F.lit("dropoff_count").alias("name"), F.col("dropoff_count").alias("n")),
            )
        ).alias("f"),
    )
    return feature_rows(tall, F.col("f.name"), window_len, F.col("f.n"), F.col("as_of"))


def trailing_count_features(events: DataFrame, as_of: dt.datetime | str, length: str = "5h",
                            date_slack_days: int | None = None) -> DataFrame:
    """Tall pickup_count and dropoff_count per station over the trailing
    window, zeros included; stations silent in the window give nothing.
    One scan and one aggregation serve both features."""
    t = ts_literal(as_of)
    return counts_to_feature_rows(_trailing_counts(events, t, length, date_slack_days), length, t)


def slot_counts(events: DataFrame, every: str = "30m") -> DataFrame:
    """Pickups and dropoffs per station, ``every``-long slot and city.

    Hot stations shrink before the shuffle, and windows made of whole slots
    can be summed from the result. A slot is numbered from the epoch; other
    kinds of event give zeros, so the slots also tell where a station had rows.
    """
    slot = F.floor(F.unix_micros("ts_iso") / F.lit(duration_micros(every)))
    return events.groupBy("station_id", slot.alias("slot"), "city_id").agg(
        F.count_if(F.col("kind") == F.lit(PICKUP)).alias("p"), F.count_if(F.col("kind") == F.lit(DROPOFF)).alias("d"))


def trailing_features_of_slots(slots: DataFrame, length: str = "5h", every: str = "30m") -> DataFrame:
    """Trailing counts at every tick from ``every``-long slot counts.

    Each slot contributes to the length/every ticks whose trailing window
    covers it: a slot [s, s + step) lies in the windows that end at
    s + step ... s + length.
    """
    step, span = duration_micros(every), duration_micros(length)
    if span % step:
        raise ValueError("length must be a whole number of ticks")
    expanded = slots.select(
        "station_id", "city_id", "p", "d", F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + span // step)).alias("tick"))
    per_tick = measures_with_city(
        expanded, ["station_id", "tick"], {"pickup_count": F.sum("p"), "dropoff_count": F.sum("d")}
    )
    as_of = F.timestamp_micros(F.col("tick") * F.lit(step))
    return counts_to_feature_rows(per_tick, length, as_of)


def backfill_trailing_features(events: DataFrame, length: str = "5h", every: str = "30m") -> DataFrame:
    """What the trailing count job writes at every tick of its schedule:
    equal to trailing_count_features at each tick, in one run."""
    return trailing_features_of_slots(slot_counts(events, every), length, every)


def avg_delta_feature(events: DataFrame, as_of: dt.datetime | str, length: str = "24h",
                      date_slack_days: int | None = None) -> DataFrame:
    """Mean delta of each station's pickups in [as_of - length, as_of)."""
    t = ts_literal(as_of)
    pickups = filter_trailing(events, t, length, date_slack_days).where(F.col("kind") == F.lit(PICKUP))
    agg = measures_with_city(
        pickups, ["station_id"], {"s": F.sum(F.col("delta").cast("double")), "n": F.count(F.col("delta"))}
    )
    return feature_rows(agg, "avg_delta_pickup", length, F.col("s") / F.col("n"), t)


def _station_counts_before(events: DataFrame, t: Column) -> DataFrame:
    return measures_with_city(events.where(F.col("ts_iso") < t), ["station_id"], {"n": F.count(F.lit(1))})


def peak_station_feature(events: DataFrame, as_of: dt.datetime | str, quantile: float = 0.9,
                         approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """1.0 for stations whose event count before as_of reaches the quantile of
    all stations' counts, else 0.0.

    The exact quantile interpolates linearly between ranked counts; Spark's
    percentile keeps one entry per distinct count, which is bounded by the
    number of stations. ``approximate`` uses percentile_approx instead, whose
    rank error is about 1/accuracy. The threshold is a scalar subquery, so no
    join or cross product is planned.
    """
    t = ts_literal(as_of)
    counts = _station_counts_before(events, t)
    if approximate:
        q = F.percentile_approx(F.col("n"), quantile, accuracy)
    else:
        q = F.percentile(F.col("n"), F.lit(quantile))
    threshold = counts.select(q.alias("q")).scalar()
    flagged = counts.select(
        "station_id", "city_id", F.when(F.col("n") >= threshold, 1.0).otherwise(0.0).alias("v")
    )
    return feature_rows(flagged, "is_peak_station", "all_time", F.col("v"), t)


def station_net_change(events: DataFrame, length: str = "1h") -> DataFrame:
    """Dropoffs minus pickups per station and epoch-aligned window: the
    forecast target. Windows with neither kind give no row."""
    kind = F.col("kind")
    return (
        events.where(kind.isin(PICKUP, DROPOFF))
        .groupBy("station_id", F.window("ts_iso", spark_interval(length)).alias("w"))
        .agg(
            F.count_if(kind == F.lit(PICKUP)).alias("pickups"),
            F.count_if(kind == F.lit(DROPOFF)).alias("dropoffs"),
        )
        .select(
            "station_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "pickups",
            "dropoffs",
            (F.col("dropoffs") - F.col("pickups")).alias("net_change"),
        )
    )


def batch_features(features: DataFrame, max_items: int = 10000) -> DataFrame:
    """Gather feature rows into lists per (window_len, as_of) for the audit copy.

    A window's rows are split over ceil(rows / max_items) lists by a hash of
    station and feature, so a list stays near ``max_items`` entries however
    many stations report. The per-window row counts are one small row per
    window, joined back (adaptive execution broadcasts them once measured).
    Each list is sorted by station_id, then feature_name, and is never empty;
    empty input gives no rows.
    """
    sizes = features.groupBy("window_len", "as_of").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(max_items))).cast("long").alias("_shards")
    )
    entry = F.struct(
        F.col("station_id"), F.col("feature_name"), F.col("city_id"), F.col("value"), F.col("event_date")
    )
    grouped = (
        features.join(sizes, ["window_len", "as_of"])
        .withColumn("shard", F.pmod(F.xxhash64("station_id", "feature_name"), F.col("_shards")))
        .groupBy("window_len", "as_of", "shard")
        .agg(F.sort_array(F.collect_list(entry)).alias("items"))
    )
    reordered = F.transform(
        F.col("items"),
        lambda x: F.struct(
            x["city_id"].alias("city_id"),
            x["station_id"].alias("station_id"),
            x["feature_name"].alias("feature_name"),
            x["value"].alias("value"),
            x["event_date"].alias("event_date"),
        ),
    )
    return grouped.select(
        "window_len", "as_of", F.size("items").cast("bigint").alias("n_features"), reordered.alias("features")
    )
