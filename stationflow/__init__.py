"""stationflow: bike-station event processing on Apache Spark.

The library turns raw station events (pickups and dropoffs) into windowed
features, keeps them in a day-partitioned tall feature table with keyed
upserts, and trains, selects and scores models on the results. Every step is
a DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session", "schemas"]
