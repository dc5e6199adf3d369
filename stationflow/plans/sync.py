"""Features kept in step with a folder of event files that come, change and go.

Each run lists the files and compares them with the list of the run before. Only the
dates whose files were added, replaced or removed are computed again. What a run changed
in the feature table, with the values before and after, is kept as its change feed.

A run is prepared as a whole, in a folder of its own: the new file list, the new features
of the touched dates, and the changes. Only then are these dates swapped into the table. A
run that was stopped after this point is completed by the next one, so a change is neither
lost nor reported twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.features import station_features
from stationflow.schemas import FEATURE, FEATURE_KEY, RAW_EVENT
from stationflow.session import ensure_utc, list_dir, path_exists, single_writer, write_text_file
from stationflow.sinks.tables import read_feature_table, write_feature_table

log = logging.getLogger("stationflow.store")

FILES = "path string, length bigint, modified timestamp, event_date date"
CHANGES = ("run int, change string, station_id string, feature_name string, window_len string, as_of timestamp, "
           "old_value double, new_value double")


def list_event_files(spark: SparkSession, source: str) -> DataFrame:
    """Path, size, time of change and date of every file under ``event_date=...`` folders; no file is opened."""
    if not path_exists(spark, source):
        return spark.createDataFrame([], FILES)
    day = F.regexp_extract("path", "/event_date=([^/]+)/", 1)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(source)
    return files.select("path", "length", F.col("modificationTime").alias("modified"), F.try_to_date(day, "yyyy-MM-dd").alias("event_date"))


def touched_dates(before: DataFrame, now: DataFrame) -> list:
    """Dates with a file that only one of two lists has in this version."""
    same = ["path", "length", "modified", "event_date"]
    changed = now.join(before, same, "left_anti").unionByName(before.join(now, same, "left_anti"))
    return sorted(r.event_date for r in changed.select("event_date").distinct().collect())


def feature_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose value differs between two tables with unique keys, with both values."""
    was = old.select(*FEATURE_KEY, F.col("value").alias("old_value"), F.lit(True).alias("was"))
    now = new.select(*FEATURE_KEY, F.col("value").alias("new_value"), F.lit(True).alias("now"))
    change = F.when(F.isnull("was"), "insert").when(F.isnull("now"), "delete").when(~F.equal_null("old_value", "new_value"), "update")
    return was.join(now, FEATURE_KEY, "full").select(change.alias("change"), *FEATURE_KEY, "old_value", "new_value").where("change IS NOT NULL")


def _swap_in(spark: SparkSession, run_path: str, table_path: str) -> None:
    """Replace the run's dates in the table; doing so again changes nothing."""
    features = spark.read.schema(FEATURE).parquet(f"{run_path}/features")
    dates = [r.event_date for r in spark.read.parquet(f"{run_path}/dates").collect()]
    write_feature_table(features, table_path, touched_only=True)
    left = {r.event_date for r in features.select("event_date").distinct().collect()}
    for date in dates:
        if date not in left and path_exists(spark, f"{table_path}/event_date={date}"):  # no features left: the date becomes an empty file
            spark.createDataFrame([], FEATURE).drop("event_date").write.mode("overwrite").parquet(f"{table_path}/event_date={date}")
    write_text_file(spark, f"{run_path}/_DONE", "")


def sync_features(spark: SparkSession, source: str, table_path: str, state_path: str) -> int | None:
    """Bring the feature table up to date with the event files; returns the run's number, or None if no file had changed.

    ``source`` holds raw events partitioned by event_date, ``state_path`` what the runs remember.
    """
    ensure_utc(spark)
    runs = sorted(int(name.removeprefix("run=")) for name in list_dir(spark, f"{state_path}/runs")
                  if path_exists(spark, f"{state_path}/runs/{name}/_PREPARED"))
    with single_writer(spark, table_path):
        last = f"{state_path}/runs/run={runs[-1]}" if runs else None
        if last and not path_exists(spark, f"{last}/_DONE"):
            log.info("completing run %d, which was stopped", runs[-1])
            _swap_in(spark, last, table_path)
        before = spark.read.schema(FILES).parquet(f"{last}/files") if last else spark.createDataFrame([], FILES)

        run = runs[-1] + 1 if runs else 1
        path = f"{state_path}/runs/run={run}"
        list_event_files(spark, source).write.mode("overwrite").parquet(f"{path}/files")
        files = spark.read.schema(FILES).parquet(f"{path}/files")
        dates = touched_dates(before, files)
        if not dates:
            return None
        left = [r.event_date for r in files.where(F.col("event_date").isin(dates)).select("event_date").distinct().collect()]
        events = spark.read.schema(RAW_EVENT).parquet(source).where(F.col("event_date").isin(left)) if left else spark.createDataFrame([], RAW_EVENT)
        station_features(events).write.mode("overwrite").parquet(f"{path}/features")
        new = spark.read.schema(FEATURE).parquet(f"{path}/features")
        old = read_feature_table(spark, table_path).where(F.col("event_date").isin(dates)) if runs else spark.createDataFrame([], FEATURE)
        feature_changes(old, new).write.mode("overwrite").parquet(f"{path}/changes")
        spark.createDataFrame([(d,) for d in dates], "event_date date").coalesce(1).write.mode("overwrite").parquet(f"{path}/dates")
        write_text_file(spark, f"{path}/_PREPARED", "")
        _swap_in(spark, path, table_path)
        log.info("run %d: %d date(s) computed again", run, len(dates))
        return run


def read_changes(spark: SparkSession, state_path: str) -> DataFrame:
    """What every run changed: run, change (insert, update or delete), key, and the values before and after."""
    names = [name for name in list_dir(spark, f"{state_path}/runs") if path_exists(spark, f"{state_path}/runs/{name}/_PREPARED")]
    if not names:
        return spark.createDataFrame([], CHANGES)
    root = f"{state_path}/runs"
    return spark.read.option("basePath", root).schema(CHANGES).parquet(*[f"{root}/{name}/changes" for name in names]).select(
        *[part.split()[0] for part in CHANGES.split(", ")])
