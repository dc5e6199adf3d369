"""Operators over the tall feature table and the raw event table: keyed merge,
newest rows, pivots, lookups, ordering and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timefmt import day_of_instant_before
from stationflow.operators.features import ts_literal
from stationflow.schemas import FEATURE_COLUMNS, FEATURE_KEY, RAW_EVENT_COLUMNS


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


def assert_unique_keys(source: DataFrame, keys: list[str] = FEATURE_KEY) -> None:
    """Raise DuplicateKeyError when a key occurs twice in the source.

    One aggregation over the source; only the first offending key reaches the
    driver.
    """
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dup[0].asDict()}")


def merge_features(target: DataFrame, source: DataFrame, keys: list[str] = FEATURE_KEY,
                   update_all: bool = False, replace_col: str | None = None, keep_before: bool = False) -> DataFrame:
    """Keyed upsert of source rows into target rows, as one full outer join.

    Matched target rows take the source value (a null source value
    overwrites) and keep every other column; several target rows with one key
    are each updated. Source rows matching no target row are added. Keys
    compare with plain equality, so a null key never matches. With
    ``update_all`` a match replaces city_id and event_date too; with
    ``replace_col`` only source rows whose flag column is true do so.

    The result carries a ``_merge`` column: 'updated', 'inserted' or 'kept'.
    With ``keep_before`` it also has ``_before``, a row's columns besides the
    keys as they were (null for an inserted row). The source must be unique on its keys (see assert_unique_keys).
    """
    other = [c for c in FEATURE_COLUMNS if c not in keys]
    t = target.select(*FEATURE_COLUMNS).withColumn("_in_t", F.lit(True))
    flag = F.col(replace_col) if replace_col else F.lit(update_all)
    s = source.select(
        *keys, *[F.col(c).alias(f"_s_{c}") for c in other], F.coalesce(flag, F.lit(False)).alias("_s_all")
    ).withColumn("_in_s", F.lit(True))
    j = t.join(s, on=keys, how="full_outer")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    cols = []
    for c in FEATURE_COLUMNS:
        if c in keys:
            cols.append(F.col(c))
        elif c == "value":
            cols.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            take_source = ~in_t | (in_s & F.col("_s_all"))
            cols.append(F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
    state = F.when(in_t & in_s, "updated").when(in_s, "inserted").otherwise("kept")
    before = [F.when(in_t, F.struct(*other)).alias("_before")] if keep_before else []
    return j.select(*cols, state.alias("_merge"), *before)


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str] = FEATURE_KEY) -> DataFrame:
    """A copy of a feature table brought up to date with a change feed.

    Every key that the feed names gets the rows of its latest version there, so
    versions that were applied before do no harm. Rows with a null key are only
    ever inserted, and each is added.
    """
    newest = F.max("version").over(Window.partitionBy(*keys))
    nameless = F.exists(F.array(*[F.isnull(k) for k in keys]), lambda missing: missing)
    latest = changes.withColumn("_newest", newest).where((F.col("version") == F.col("_newest")) | nameless)
    return table.select(*FEATURE_COLUMNS).join(changes.select(*keys), keys, "left_anti").select(*FEATURE_COLUMNS).union(
        latest.select(*FEATURE_COLUMNS))


def latest_features(features: DataFrame) -> DataFrame:
    """Newest row per (station_id, feature_name, window_len).

    Ties on as_of go to the greatest value (null only when all are null);
    rows still tied differ at most in city_id and event_date, of which the
    greatest non-null is taken. Written as one aggregation of max(struct),
    which combines partially before the shuffle: a hot station sends one
    candidate per task rather than its whole history.
    """
    keys = ["station_id", "feature_name", "window_len"]
    best = (
        features.groupBy(*keys)
        .agg(
            F.max(F.struct("as_of", "value", "city_id")).alias("a"),
            F.max(F.struct("as_of", "value", "event_date")).alias("b"),
        )
    )
    return best.select(
        F.col("a.city_id").alias("city_id"),
        *keys,
        F.col("a.value").alias("value"),
        F.col("a.as_of").alias("as_of"),
        F.col("b.event_date").alias("event_date"),
    )


def pivot_features(features: DataFrame, names: list[str], window_len: str = "5h",
                   as_of: dt.datetime | str | None = None) -> DataFrame:
    """Tall -> wide: one row per station, one column per feature name.

    A column is the greatest non-null value of that feature among the rows
    kept (window_len, and as_of when given); a missing feature is null, not 0.
    With as_of None pass the output of latest_features to pivot the newest rows.
    """
    rows = features.where((F.col("window_len") == F.lit(window_len)) & F.col("feature_name").isin(names))
    if as_of is not None:
        rows = rows.where(F.col("as_of") == ts_literal(as_of))
    return rows.groupBy("station_id").agg(
        *[F.max(F.when(F.col("feature_name") == F.lit(n), F.col("value"))).alias(n) for n in names]
    )


def pivot_latest_features(features: DataFrame, names: list[str], window_len: str = "5h") -> DataFrame:
    """Each station's newest values of the named features, as columns. The
    filter sits on grouping keys of latest_features, so it runs before it."""
    kept = features.where((F.col("window_len") == F.lit(window_len)) & F.col("feature_name").isin(names))
    return pivot_features(latest_features(kept), names, window_len)


def lookup_features(features: DataFrame, station_id: str, window_len: str) -> DataFrame:
    """All feature rows of one station and window length."""
    return features.where((F.col("station_id") == F.lit(station_id)) & (F.col("window_len") == F.lit(window_len)))


def feature_history(features: DataFrame) -> DataFrame:
    """All feature rows, newest first (a range-partitioned global sort)."""
    return features.orderBy(F.col("as_of").desc())


def latest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The n newest events by event time; ties broken by event_id, station_id,
    kind and delta. Planned as a per-task top-n and a final merge."""
    return events.select(*RAW_EVENT_COLUMNS).orderBy(
        F.col("ts_iso").desc(), "event_id", "station_id", "kind", "delta"
    ).limit(n)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows, for a quick look."""
    return df.limit(n)


def expire_audit_rows(rows: DataFrame, now: dt.datetime | str, days: int = 14,
                      time_col: str = "as_of") -> DataFrame:
    """Rows younger than the retention age: time strictly after now - days.
    Returns the survivors; deletes nothing."""
    cutoff = F.timestamp_micros(F.unix_micros(ts_literal(now)) - F.lit(days * 86_400_000_000))
    return rows.where(F.col(time_col) > cutoff)


def count_day_events(events: DataFrame) -> DataFrame:
    """Events per event_date partition, for the run log."""
    return events.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_events"))


def reconcile_features(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys on which stored feature rows disagree with freshly computed ones.

    ``expected`` is unique on its keys. ``status`` is 'missing' (not stored),
    'unfounded' (no such feature) or 'different' (a stored value is null or not
    the expected one). Stored repeats that all hold the right value agree.
    """
    held = stored.groupBy(*FEATURE_KEY).agg(
        F.count("*").alias("n_stored"), F.count("value").alias("n_values"),
        F.min("value").alias("least_value"), F.max("value").alias("stored_value"))
    both = held.join(expected.select(*FEATURE_KEY, F.col("value").alias("expected_value")), FEATURE_KEY, "full_outer")
    same = (F.col("n_values") == F.col("n_stored")) & (F.col("least_value") == F.col("expected_value")) & (
        F.col("stored_value") == F.col("expected_value"))
    status = (F.when(F.col("n_stored").isNull(), "missing").when(F.col("expected_value").isNull(), "unfounded")
              .when(~F.coalesce(same, F.lit(False)), "different"))
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *FEATURE_KEY, "status", F.coalesce("n_stored", F.lit(0)).alias("n_stored"), "stored_value", "expected_value")


def migrate_features(features: DataFrame, stations: DataFrame, renamed: dict[str, str]) -> DataFrame:
    """One row per key under the features' present names.

    Takes the greatest non-null value and city of a key's rows; a city no row
    knows comes from the station list, and event_date from as_of.
    """
    name = F.coalesce(*[F.when(F.col("feature_name") == old, F.lit(new)) for old, new in renamed.items()], F.col("feature_name"))
    rows = features.withColumn("feature_name", name).groupBy(*FEATURE_KEY).agg(F.max("value").alias("value"), F.max("city_id").alias("city_id"))
    listed = stations.select("station_id", F.col("city_id").alias("listed_city"))
    return rows.join(listed, "station_id", "left").withColumn("city_id", F.coalesce("city_id", "listed_city")).withColumn(
        "event_date", day_of_instant_before(F.col("as_of"))).select(*FEATURE_COLUMNS)


def profile_dataset(df: DataFrame) -> DataFrame:
    """Row count, column count and column names of a dataset."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(",".join(df.columns)).alias("columns"),
    )
