"""Telling leaked secrets from look-alikes with a random forest.

A scan finds every string that could be a key, token or password. Most of them
are not: commit ids, checksums, placeholders, names in code. A forest trained on
findings that people labelled removes those. It sees a finding's length, how
usual its character transitions are in the corpus, how much of it is made of
dictionary words, its characters, its document's path and the words around it.

Secrets are never written out: a finding holds its place and a hash.

Defined results: null and empty texts have no findings; a null path counts as
empty; repeated rows have findings of their own; further columns stay; an empty
table gives no findings. Without any finding to learn from there is no forest, and
scores are null; otherwise training needs both labels and raises ValueError
without them.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import tables

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{16,}=*")
ASSIGNED = re.compile(r"[=:]\s{0,3}[\"']?$")
WORD = re.compile(r"[^\W\d_]+")
PATH_BUCKETS, NEAR_BUCKETS = 24, 48
LONGEST_WORD = 12


def learn_text(docs: DataFrame, words: int = 20_000) -> tuple[np.ndarray, set[str]]:
    """From all texts: log2 probabilities of each byte after each other, and the most frequent words of four letters and more."""

    def transitions(batches):
        table = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                raw = np.frombuffer((text or "").encode(), dtype=np.uint8).astype(np.int64)
                np.add.at(table, raw[:-1] << 8 | raw[1:], 1)
        yield tables.slices(table)

    texts = docs.select("text")
    table = tables.total(texts.mapInPandas(transitions, tables.SCHEMA), (256, 256)) + 0.1
    found = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    found = found.where(F.length("word").between(4, LONGEST_WORD)).groupBy("word").count()
    top = found.orderBy(F.desc("count"), "word").limit(words)
    return np.log2(table / table.sum(axis=1, keepdims=True)), {r.word for r in top.collect()}


def coverage(value: str, dictionary: set[str]) -> float:
    """The share of a string covered by dictionary words, taking the longest at each place."""
    text, at, covered = value.lower(), 0, 0
    while at < len(text):
        size = next((n for n in range(LONGEST_WORD, 3, -1) if text[at:at + n] in dictionary), 0)
        covered += size
        at += size or 1
    return covered / len(text)


def _buckets(words: list[str], count: int) -> np.ndarray:
    out = np.zeros(count)
    for word in words:
        out[zlib.crc32(word.lower().encode()) % count] = 1
    return out


def features(value: str, before: str, after: str, path: str, usual: np.ndarray, dictionary: set[str]) -> np.ndarray:
    raw = np.frombuffer(value.encode(), dtype=np.uint8)
    steps = usual[raw[:-1], raw[1:]]
    shares = [np.mean([test(c) for c in value]) for test in (str.isdigit, str.isupper, str.islower, "0123456789abcdef".__contains__)]
    near = [f"<{w}" for w in WORD.findall(before)[-3:]] + [f">{w}" for w in WORD.findall(after)[:2]]
    return np.concatenate([
        [len(value), steps.mean(), steps.min(), coverage(value, dictionary), len(set(value)) / len(value), bool(ASSIGNED.search(before))],
        shares, _buckets(WORD.findall(path), PATH_BUCKETS), _buckets(near, NEAR_BUCKETS)])


def find_candidates(docs: DataFrame, usual: np.ndarray, dictionary: set[str]) -> DataFrame:
    """Every finding in ``text``: the document's other columns, start, length, value_sha256 and features."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", "start", "length", "value_sha256", "features")]
    known = docs.sparkSession.sparkContext.broadcast((usual, dictionary))

    def scan(batches):
        for batch in batches:
            at, out = [], []
            for row, (text, path) in enumerate(zip(batch["text"], batch["path"])):
                for match in CANDIDATE.finditer(text or ""):
                    value, start = match[0], match.start()
                    before = text[max(0, start - 60):start]
                    if value.isdigit() or not (any(map(str.isdigit, value)) or ASSIGNED.search(before)):
                        continue
                    at.append(row)
                    out.append((start, len(value), hashlib.sha256(value.encode()).hexdigest(),
                                features(value, before, text[match.end():match.end() + 40], path or "", *known.value)))
            found = pd.DataFrame(out, columns=["start", "length", "value_sha256", "features"])
            yield pd.concat([batch[[f.name for f in kept]].iloc[at].reset_index(drop=True), found], axis=1)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.mapInPandas(scan, f"{schema}, start long, length long, value_sha256 string, features array<double>")


def train_forest(findings: DataFrame, rows_per_label: int = 5000, trees: int = 40) -> RandomForestClassificationModel | None:
    """Fit on at most ``rows_per_label`` findings of each label (1: a secret), chosen by hash; None without any finding."""
    known = findings.where("label IN (0, 1)").select("label", "features", F.xxhash64("value_sha256", "start").alias("order"))
    picked = [known.where(F.col("label") == label).orderBy("order").limit(rows_per_label) for label in (0, 1)]
    rows = picked[0].union(picked[1]).select(F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"))
    if rows.select("label").distinct().count() < 2:
        if findings.isEmpty():
            return None
        raise ValueError("training needs findings of both labels")
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1).fit(rows)


def score_findings(findings: DataFrame, model: RandomForestClassificationModel | None, threshold: float = 0.5) -> DataFrame:
    """Adds ``score`` (probability of a real secret) and ``is_secret``; both null without a model."""
    if model is None:
        return findings.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")}).drop("features")
    scored = model.transform(findings.withColumn("features", array_to_vector("features")))
    score = vector_to_array("probability")[1]
    return scored.withColumn("score", score).withColumn("is_secret", F.col("score") >= threshold).drop(
        "features", "rawPrediction", "probability", "prediction")
