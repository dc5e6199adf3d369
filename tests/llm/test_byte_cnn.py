"""The byte network on made-up texts: clean word salad against shouted, marked or repeated words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import byte_cnn as cnn


def salad(rng, n):
    return " ".join("".join(rng.choice(["ta", "ri", "no", "sel", "um", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def samples(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        text = salad(rng, rng.choice([20, 80, 400]))
        if i % 3 == 0:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), (text.split()[0] + " ") * 80])
        yield i, text, int(i % 3 != 0)


def test_neighbouring_chunks_share_a_filters_width():
    for size in (513, 1008, 1009, 5000, 25_000):
        raw = np.random.default_rng(size).integers(33, 127, size).astype(np.uint8).tobytes()
        starts = [raw.index(bytes(row)) for row in cnn.chunks(raw.decode())]
        assert starts[0] == 0 and starts[-1] == size - cnn.CHUNK
        assert max(np.diff(starts)) <= cnn.CHUNK - cnn.TAPS * cnn.STEP


def test_chunks_cover_the_text():
    for size in (0, 1, 511, 512, 513, 5000):
        text = "".join(chr(33 + i % 90) for i in range(size))
        rows = cnn.chunks(text)
        assert rows.shape == (max(1, -(-(size - 16) // (cnn.CHUNK - 16))), cnn.CHUNK)
        assert bytes(rows[0]).rstrip(b"\0") == text.encode()[:cnn.CHUNK]
        assert size < cnn.CHUNK or bytes(rows[-1]) == text.encode()[-cnn.CHUNK:]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    rows, sizes, labels = rng.integers(60, 90, (5, cnn.CHUNK)).astype(np.uint8), np.array([2, 3]), np.array([0, 1], np.float32)
    model = cnn.ByteNetwork()
    model.parameters = {k: v.astype(np.float64) for k, v in model.parameters.items()}

    def loss():
        logits = model.logits(rows, sizes)
        return np.mean(np.log1p(np.exp(-logits)) + (1 - labels) * logits)

    for name, gradient in model.gradients(rows, sizes, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = model.parameters[name][at], 1e-6
        model.parameters[name][at] = kept + step
        above = loss()
        model.parameters[name][at] = kept - step
        assert gradient[at] == pytest.approx((above - loss()) / (2 * step), rel=1e-3)
        model.parameters[name][at] = kept


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(list(samples(900, 1)), "doc_id long, text string, quality int")
    model = cnn.train_quality_model(docs, docs.where("doc_id < 600"), rows_per_class=200)
    odd = spark.createDataFrame([(None, None, 1), (None, "", 1)], docs.schema)
    rows = docs.where("doc_id >= 600").union(odd).select("*", cnn.quality_score(F.col("text"), model).alias("score")).collect()
    known = [r for r in rows if r.doc_id]
    assert np.mean([(r.score >= 0.5) == r.quality for r in known]) > 0.95
    empty = [r.score for r in rows if not r.doc_id]
    assert empty[0] == empty[1] and 0 <= empty[0] <= 1


def test_trains_on_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(cnn.ByteNetwork, "train", lambda self, texts, labels: seen.extend(texts))
    docs = spark.createDataFrame([(i, salad(random.Random(i), 3000), i % 2) for i in range(4)], "doc_id long, text string, quality int")
    cnn.train_quality_model(docs, docs)
    assert [t.tolist() for t in seen] == [cnn.chunks(r.text).tolist() for r in docs.orderBy("doc_id").collect()]


def test_needs_both_classes(spark):
    docs = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, quality int")
    with pytest.raises(ValueError):
        cnn.train_quality_model(docs, docs)
