"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of links (a, b).

    Each round hangs a node's neighbours on the smallest of them, first the
    larger ones, then the smaller; it ends when every component is a star.
    Neighbours are only counted down to a minimum, so no node's links are gathered.
    """
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen, turn = now, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("top"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("top"))
        below = edges.join(least, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a <> b")
        edges = below.union(least.select("a", "top")).distinct()
    tops = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops.select("node", "node"))
