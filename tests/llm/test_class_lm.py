"""The class model on made-up texts in two invented languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import class_lm as lm


def text(rng, n):
    """Words of one language, nouns and verbs in turn."""
    noun, verb = rng.choice([("ka", "ut"), ("ol", "em")])
    return " ".join(f"{'bdfg'[min(3, int(rng.expovariate(1)))]}{rng.randrange(30)}{(noun, verb)[i % 2]}" for i in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, rng.randrange(5, 60)), 0) for i in range(400)] + [(400, None, 0), (401, "", 0), (402, "New words ÉX", 0), (403, "d1ka " * 30_000, 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)


def test_exchange_never_lowers_the_likelihood():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 3, 40)
    follows = rng.poisson(np.where((group[:, None] + 1) % 3 == group, 9, 1))

    def likelihood(own):
        member = np.eye(3)[own]
        t = member.T @ follows @ member
        return sum(x * math.log(x) for x in t.ravel() if x) - sum(x * math.log(x) for x in (*t.sum(0), *t.sum(1)) if x)

    scores = [likelihood(lm.exchange_clusters(follows, 3, sweeps)) for sweeps in range(13)]
    assert all(b >= a - 1e-6 for a, b in zip(scores, scores[1:]))
    assert scores[-1] >= likelihood(group) - 1e-6


def test_counts_and_held_out_probability(spark, corpus):
    rows, df = corpus
    model = lm.train(df.where("doc_id % 4 <> 1"), classes=6, alone=20, suffixes=6, rarest=200)
    counts = Counter(w for i, t, _ in rows if i % 4 != 1 for w in lm.words_of(t))
    assert (model.tokens, model.types) == (sum(counts.values()), len(counts)) and len(model.frequent) < len(counts)
    got = {r.doc_id: r for r in lm.score(df, model).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        words = lm.words_of(t)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert got[i].log_counts == pytest.approx(sum(math.log10(counts[w] + 0.5) for w in words))
    held = [r for i, r in got.items() if i % 4 == 1 and i < 400]
    plain = sum(r.log_counts - r.n_tokens * math.log10(model.tokens + 0.5 * (model.types + 1)) for r in held)
    assert sum(r.score for r in held) > plain + 0.2 * sum(r.n_tokens for r in held)


def test_probabilities_add_up_to_one(corpus):
    rows, df = corpus
    model = lm.train(df, classes=5, alone=10, suffixes=4)
    counts = Counter(w for _, t, _ in rows for w in lm.words_of(t))
    words = list(counts)
    classes = model.item_class[model.item_numbers(words, lm._hashes(words))]
    for previous in range(5):
        seen = sum(10 ** (model.transition[previous, c] - model.share[c]) * (counts[w] + 0.5) for w, c in zip(words, classes))
        unseen = sum(10 ** (model.transition[previous] - model.share) * 0.5)
        assert seen + unseen == pytest.approx(1)


def test_words_beyond_the_most_frequent_learn_from_their_neighbours(spark):
    """Two kinds of words take turns, and their endings do not tell them apart."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'nv'[at % 2]}{rng.randrange(300)}x_y" for at in range(60))) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = lm.train(df.where("doc_id % 4 <> 1"), classes=4, alone=20, suffixes=6)
    words = [f"{kind}{n}x_y".encode() for kind in "nv" for n in range(300)]
    found = model.item_class[model.item_numbers(words, lm._hashes(words))]
    assert not set(found[:300]) & set(found[300:])
    held = lm.score(df.where("doc_id % 4 = 1"), model).collect()
    plain = sum(r.log_counts - r.n_tokens * math.log10(model.tokens + 0.5 * (model.types + 1)) for r in held)
    assert sum(r.score for r in held) > plain + 0.2 * sum(r.n_tokens for r in held)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(none)
    assert lm.score(none, model).count() == 0
    row = lm.score(spark.createDataFrame([(1, "a b")], none.schema), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0)
