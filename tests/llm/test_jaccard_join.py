import random
import re

import numpy as np
import pytest

from stationflow.llm import jaccard_join as jj
from stationflow.session import list_dir, shared_root


def brute_force(texts, percent=90, n=3):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    top = list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and find(i) != find(j):
                one, two = sorted((find(i), find(j)))
                top[two] = one
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def corpus(rng):
    """Made-up texts: edited and exact copies, chains of edits, and a passage that many texts share."""
    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage, texts = words(40), [None, "", " \n", "one", "ONE", "one two", "É two", "é two", "a b c"]
    for size in (12, 60, 61, 150, 400, 1500):
        for _ in range(4):
            text = words(size)
            texts.append(" ".join(text))
            for _ in range(12):
                if rng.random() < 0.3:
                    text = list(text)
                copy = text if rng.random() < 0.5 else list(text)
                for _ in range(rng.randrange(1 + size // 60)):
                    copy[rng.randrange(len(copy))] = f"new{rng.random()}"
                texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "\t".join(copy))
    for i in range(80):
        texts.append(" ".join(passage + words(i % 9)))
        texts.append(" ".join(words(30) + passage))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, frequent", [(1, 32), (2, 5), (3, -10**9), (4, 10**9)])
def test_same_components_as_comparing_all_pairs(spark, seed, frequent):
    texts = corpus(random.Random(seed))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    got = jj.near_duplicates(df, jj.Join(frequent=frequent)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts)


@pytest.mark.parametrize("frequent", [32, -10**9])
def test_longer_shingles_and_a_lower_threshold(spark, frequent):
    texts = corpus(random.Random(5))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = jj.near_duplicates(df, jj.Join(n=5, percent=80, frequent=frequent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, 80, 5)


def test_neighbouring_pairs_meet_for_every_link():
    """Random sets of frequent tokens at the edge of the threshold."""
    rng = random.Random(6)
    for _ in range(3000):
        percent = rng.choice([75, 80, 90, 95])
        join = jj.Join(percent=percent)
        union = rng.sample(range(10**6), rng.randrange(4, 300))
        missing = rng.sample(union, len(union) * (100 - percent) // 100)
        cut = rng.randrange(len(missing) + 1)
        sets = sorted((np.array(sorted(set(union) - set(part)), dtype=np.uint64) for part in (missing[:cut], missing[cut:])), key=len)
        often = rng.random()
        keys = [join.keys(t, t % 7, (t % 1000) / 1000 < often) for t in sets]
        short = {int(k): (p, b) for k, p, b, s in zip(*keys[0]) if s}
        met = [(short[int(k)], (p, b)) for k, p, b, _ in zip(*keys[1]) if int(k) in short]
        least = percent * (len(sets[0]) + len(sets[1]))
        assert any((100 + percent) * (min(b, d) + min(len(sets[0]) - p, len(sets[1]) - q)) >= least for (p, b), (q, d) in met)


def test_a_passage_shared_by_many_long_texts(spark):
    rng = random.Random(8)  # made-up texts of 500 words around one passage of 60
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join([*(f"w{rng.randrange(5000)}" for _ in range(220)), passage, *(f"w{rng.randrange(5000)}" for _ in range(220))]) for _ in range(2000)]
    texts[7] = texts[1900] + " more"
    got = jj.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 7 if i == 1900 else i for i in range(2000)}


def test_only_tables_that_the_result_reads_stay(spark):
    root = f"{shared_root(spark)}/stationflow"
    before = set(list_dir(spark, root))
    got = jj.near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "A b c d"), (3, "e f g h")], "doc_id long, text string"))
    stay = {table for folder in set(list_dir(spark, root)) - before if folder.startswith("jaccard-join") for table in list_dir(spark, f"{root}/{folder}")}
    assert stay == {"scan", "nodes"}
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}


def test_sets_that_share_many_keys_meet_once(spark):
    entries = [(key, node, 200, key, key, True, 0, 0, 0, 0, node) for node in range(30) for key in range(node % 3, 60)]
    table = spark.createDataFrame(entries, "key long, node long, n int, place int, before int, shorter boolean, "
                                  + ", ".join(f"{c} long" for c in jj.PARITY) + ", component long")
    met = jj.meet_across(jj.with_earlier_keys(table), jj.Join()).selectExpr("x.node AS a", "y.node AS b").collect()
    assert len(met) == len(set(met)) == 30 * 29


def test_whole_sets_are_only_compared_where_nearly_linked(spark, monkeypatch):
    # Made-up texts: one text with six words changed, others in each, so that 18 of 598 shingles are new.
    base, texts = [f"w{i}" for i in range(600)], []
    for i in range(33):
        text = list(base)
        text[3 + 3 * i::99] = [f"new{i}-{at}" for at in range(len(text[3 + 3 * i::99]))]
        texts.append(" ".join(text))
    kept = []
    monkeypatch.setattr(jj, "remove_own_path", lambda _, path: kept.append(path))
    got = jj.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts)
    met, likely = (sum(spark.read.parquet(f"{kept[-1]}/{name}").count() for name in names)
                   for names in (("pairs", "pairs-across"), ("pairs-likely", "across-likely")))
    assert met > 100 and likely < met / 100


def test_empty_and_wordless_tables(spark):
    assert jj.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    df = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert sorted(map(tuple, jj.near_duplicates(df).collect())) == [(1, 0, 1), (2, 0, 2)]


def test_parity_bits_differ_no_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size, changed in ((1, 1), (40, 4), (300, 30), (5000, 700)):
        tokens = rng.integers(0, 2**64, size + changed, dtype=np.uint64)
        one, other = tokens[:size], tokens[changed:]
        bits = np.bitwise_count((jj.parity_bits(one) ^ jj.parity_bits(other)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(one, other))
        assert not (jj.parity_bits(one) ^ jj.parity_bits(one[::-1])).any()
