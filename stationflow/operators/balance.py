"""Running bike balance of each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.features import DROPOFF, PICKUP


def dock_occupancy(events: DataFrame, stations: DataFrame, block: str = "day") -> DataFrame:
    """One row per station and instant: change, balance since the first event,
    and whether some opening stock would have fitted the docks so far.

    The balance is a prefix sum in two steps, so a busy station's history is
    spread over its days (or another ``block`` that date_trunc knows): sums and
    extremes run within each block, and the few totals per block carry them on.
    """
    delta = F.when(F.col("kind") == DROPOFF, F.col("delta")).otherwise(-F.col("delta"))
    at = events.where(F.col("kind").isin(PICKUP, DROPOFF)).groupBy("station_id", "ts_iso").agg(
        F.coalesce(F.sum(delta), F.lit(0)).alias("change"))
    at = at.withColumn("block", F.date_trunc(block, "ts_iso"))

    within = Window.partitionBy("station_id", "block").orderBy("ts_iso").rowsBetween(Window.unboundedPreceding, 0)
    at = at.withColumn("sum", F.sum("change").over(within))
    at = at.withColumn("high", F.max("sum").over(within)).withColumn("low", F.min("sum").over(within))

    blocks = at.groupBy("station_id", "block").agg(F.sum("change").alias("total"), F.max("sum").alias("top"), F.min("sum").alias("bottom"))
    before = Window.partitionBy("station_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("start", F.coalesce(F.sum("total").over(before), F.lit(0)))
    blocks = blocks.select(
        "station_id", "block", "start",
        F.greatest(F.lit(0), F.max(F.col("start") + F.col("top")).over(before)).alias("top"),
        F.least(F.lit(0), F.min(F.col("start") + F.col("bottom")).over(before)).alias("bottom"),
    )
    spread = F.greatest("top", F.col("start") + F.col("high")) - F.least("bottom", F.col("start") + F.col("low"))
    return at.join(blocks, ["station_id", "block"]).join(stations.select("station_id", "capacity"), "station_id", "left").select(
        "station_id", "ts_iso", "change", (F.col("start") + F.col("sum")).alias("balance"), "capacity",
        (spread <= F.col("capacity")).alias("fits_capacity"),
    )


def bike_moves(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Moves that even out each day's gains and losses within a city.

    Gaining stations lay their surplus bikes on a line, one after another, and
    losing stations their gaps on another. Where a stretch of the first lies
    over a stretch of the second, its bikes move. So a list is never longer than
    the number of its stations, and it ends when either side is served.
    """
    net = F.count_if(F.col("kind") == DROPOFF) - F.count_if(F.col("kind") == PICKUP)
    gains = events.groupBy(F.to_date("ts_iso").alias("move_date"), "station_id").agg(net.alias("gain")).where("gain <> 0")
    gains = gains.join(stations.select("station_id", "city_id"), "station_id")
    city, gives = ["move_date", "city_id"], F.col("gain") > 0
    amount = F.abs("gain")
    line = Window.partitionBy(*city, gives).orderBy("station_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = gains.withColumn("end", F.sum(amount).over(line)).withColumn("start", F.col("end") - amount)
    both = Window.partitionBy(*city)
    placed = placed.withColumn("served", F.least(
        F.coalesce(F.max(F.when(gives, F.col("end"))).over(both), F.lit(0)),
        F.coalesce(F.max(F.when(~gives, F.col("end"))).over(both), F.lit(0))))
    cuts = placed.where("start < served").groupBy(*city, "served", "start").agg(
        F.max(F.when(gives, F.col("station_id"))).alias("giver"), F.max(F.when(~gives, F.col("station_id"))).alias("taker"))
    along = Window.partitionBy(*city).orderBy("start")
    return cuts.select(
        *city,
        F.last("giver", ignorenulls=True).over(along).alias("from_station"),
        F.last("taker", ignorenulls=True).over(along).alias("to_station"),
        (F.coalesce(F.lead("start").over(along), F.col("served")) - F.col("start")).alias("bikes"),
    )
