import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from stationflow.llm import exact_dedup, golomb


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1], [0, 1, 2, 3], [5, 2**40, 2**63, 2**64 - 1]])
def test_golomb_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert golomb.decode(len(values), *golomb.encode(values)).tolist() == values.tolist()


def test_golomb_random_hashes_take_few_bits():
    values = np.unique(np.random.default_rng(1).integers(0, 2**63, 100_000, dtype=np.uint64))
    width, unary, low = golomb.encode(values)
    assert (golomb.decode(len(values), width, unary, low) == values).all()
    assert len(unary) + len(low) < 7 * len(values)


@pytest.mark.parametrize("owner_size, filter_bits", [(1 << 20, 27), (20, 10)])
def test_matches_grouping_by_text(spark, owner_size, filter_bits):
    rng = random.Random(5)
    texts = ["", None, "a", "a ", "A", "é" * 30_000, "x" * 200_000] + [f"text {i}" for i in range(300)]
    data = [(i, rng.choice(texts) if i % 3 else "hot", i) for i in range(1500)] + [(None, "hot", 1), (None, "only null", 2)]
    df = spark.createDataFrame(data, "doc_id long, text string, kept long").repartition(7)
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(df, owner_size, filter_bits).collect()}
    groups = defaultdict(list)
    for i, t, _ in data:
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(i)
    assert len(got) == len(data)
    for sha, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            r = got[i, sha]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), i == keep)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
