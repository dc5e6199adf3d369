"""A byte-level convolutional network in NumPy that scores text quality.

A text's bytes are cut into overlapping chunks that cover it from end to end.
Learned filters slide over each chunk, their largest responses describe it, and
a small layer turns that into features, whose mean over all chunks gives one
probability.

Defined results: a null or empty text is scored as one chunk of padding; every
row gets a score of its own; an empty table gives an empty result, and leaves the
network untrained. Otherwise training needs labelled rows of both classes and
raises ValueError without them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, STEP, TAPS = 512, 4, 4
DEPTH, FILTERS, HIDDEN = 8, 48, 24
#: Texts that score lower are rejected.
KEEP = 0.3


def chunks(text: str | None) -> np.ndarray:
    """Rows of CHUNK bytes that cover a text, evenly spread; neighbours share a filter's width at least, so none of its places is missed."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    if len(raw) <= CHUNK:
        return np.pad(raw, (0, CHUNK - len(raw)))[None]
    gaps = -(-(len(raw) - CHUNK) // (CHUNK - TAPS * STEP))
    starts = np.arange(gaps + 1) * (len(raw) - CHUNK) // gaps
    return np.lib.stride_tricks.sliding_window_view(raw, CHUNK)[starts]


class ByteNetwork:
    """Parameters: ``bytes`` embeds each byte, ``filters`` span TAPS steps of STEP bytes."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def normal(*shape):
            return (rng.normal(size=shape) / np.sqrt(np.prod(shape[:-1]))).astype(np.float32)

        self.parameters = {
            "bytes": rng.normal(size=(256, DEPTH)).astype(np.float32),
            "filters": normal(TAPS * STEP * DEPTH, FILTERS), "offset": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN), "hidden_offset": np.zeros(HIDDEN, np.float32),
            "out": normal(HIDDEN, 1)[:, 0], "out_offset": np.zeros(1, np.float32),
        }

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's response at each step of each chunk."""
        p = self.parameters
        steps = p["bytes"][rows].reshape(-1, STEP * DEPTH)
        taps = p["filters"].reshape(TAPS, STEP * DEPTH, FILTERS).transpose(1, 0, 2).reshape(STEP * DEPTH, -1)
        parts = (steps @ taps).reshape(len(rows), CHUNK // STEP, TAPS, FILTERS)
        valid = CHUNK // STEP - TAPS + 1
        out = parts[:, :valid, 0].copy()
        for tap in range(1, TAPS):
            out += parts[:, tap:tap + valid, tap]
        return out

    def features(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = self.parameters
        pooled = np.maximum(pooled + p["offset"], 0)
        return pooled, np.maximum(pooled @ p["hidden"] + p["hidden_offset"], 0)

    def logits(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One logit per text; ``sizes`` is each text's number of consecutive chunks."""
        pooled = np.concatenate([self.responses(rows[i:i + 64]).max(axis=1) for i in range(0, len(rows), 64)])
        means = np.add.reduceat(self.features(pooled)[1], np.cumsum(sizes) - sizes) / sizes[:, None]
        return means @ self.parameters["out"] + self.parameters["out_offset"]

    def gradients(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss. Only a filter's strongest place in a chunk takes part."""
        p = self.parameters
        found = [(part.max(axis=1), part.argmax(axis=1)) for part in (self.responses(rows[i:i + 64]) for i in range(0, len(rows), 64))]
        most, best = map(np.concatenate, zip(*found))
        pooled, hidden = self.features(most)
        means = np.add.reduceat(hidden, np.cumsum(sizes) - sizes) / sizes[:, None]
        error = (1 / (1 + np.exp(-(means @ p["out"] + p["out_offset"]))) - labels).astype(np.float32) / len(labels)
        to_hidden = np.repeat(error / sizes, sizes).astype(np.float32)[:, None] * p["out"] * (hidden > 0)
        to_pooled = to_hidden @ p["hidden"].T * (pooled > 0)
        width = TAPS * STEP
        to_bytes, to_filters = np.zeros_like(p["bytes"]), np.zeros_like(p["filters"])
        for part in (slice(i, i + 256) for i in range(0, len(rows), 256)):  # long texts have many chunks
            seen = np.take_along_axis(rows[part, None], (best[part, :, None] * STEP + np.arange(width)), axis=2)
            np.add.at(to_bytes, seen, to_pooled[part, :, None, None] * p["filters"].T.reshape(FILTERS, width, DEPTH))
            to_filters += np.einsum("cf,cfwd->wdf", to_pooled[part], p["bytes"][seen], optimize=True).reshape(-1, FILTERS)
        return {
            "bytes": to_bytes,
            "filters": to_filters, "offset": to_pooled.sum(axis=0),
            "hidden": pooled.T @ to_hidden, "hidden_offset": to_hidden.sum(axis=0),
            "out": means.T @ error, "out_offset": error.sum(keepdims=True),
        }

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 3e-3) -> None:
        """Adam over shuffled batches; the rate falls to zero."""
        rng = np.random.default_rng(1)
        means = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        squares = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        steps, turn = epochs * -(-len(texts) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                picked = order[at:at + batch]
                turn += 1
                found = self.gradients(np.concatenate([texts[i] for i in picked]), np.array([len(texts[i]) for i in picked]), labels[picked])
                for name, gradient in found.items():
                    means[name] += 0.1 * (gradient - means[name])
                    squares[name] += 0.001 * (gradient**2 - squares[name])
                    change = means[name] / (1 - 0.9**turn) / (np.sqrt(squares[name] / (1 - 0.999**turn)) + 1e-8)
                    self.parameters[name] -= (rate * (1 - (turn - 1) / steps) * change).astype(np.float32)


def _untrained(docs: DataFrame) -> ByteNetwork:
    """What training gives without both classes: nothing to score needs no training."""
    if docs.isEmpty():
        return ByteNetwork()
    raise ValueError("training needs labelled texts of both classes")


def train_quality_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> ByteNetwork:
    """Fit on a bounded sample: ``rows_per_class`` labelled texts of each class, chosen by a hash of their id,
    each read whole. The output is set back to the classes' true shares.

    labels: doc_id, quality (0 or 1).
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    shares = dict(map(tuple, known.groupBy("quality").count().collect()))
    if len(shares) < 2:
        return _untrained(docs)
    order = F.xxhash64("doc_id")
    picked = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(rows_per_class) for q in (0, 1)]

    @F.pandas_udf("binary")
    def sample(text: pd.Series) -> pd.Series:
        return pd.Series([chunks(t).tobytes() for t in text])

    found = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    found = found.select("doc_id", "quality", sample("text").alias("chunks")).toPandas().sort_values("doc_id")
    quality = found["quality"].to_numpy(dtype=np.float32)
    if len(set(quality)) < 2:
        return _untrained(docs)
    model = ByteNetwork()
    model.train([np.frombuffer(c, dtype=np.uint8).reshape(-1, CHUNK) for c in found["chunks"]], quality)
    model.parameters["out_offset"] += np.float32(np.log(shares[1] / shares[0]) - np.log(quality.sum() / (1 - quality).sum()))
    return model


def quality_score(text: Column, model: ByteNetwork) -> Column:
    """The probability that a text is labelled 1."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        out = np.empty(len(text))
        for i, t in enumerate(text):
            rows = chunks(t)
            out[i] = model.logits(rows, np.array([len(rows)]))[0]
        return pd.Series(1 / (1 + np.exp(-out)))

    return score(text)
