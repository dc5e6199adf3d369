"""The membership filter on random hashes."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from stationflow.llm.filters import membership_filter


def test_a_filter_is_gathered_in_a_few_times_its_size(spark):
    members = spark.range(200_000).select(F.xxhash64("id").alias("hash"))
    tracemalloc.start()
    try:
        held = membership_filter(members)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 8 * held.words.nbytes
    assert held.may_hold(members.toPandas()["hash"].to_numpy()).all()
    others = np.random.default_rng(1).integers(-2**63, 2**63, 100_000)
    assert held.may_hold(others).mean() < 0.02
