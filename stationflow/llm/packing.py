"""Packing token sequences along a space-filling curve.

Each document's tokens are hashed into a vector and projected to three
dimensions. Documents are range-sorted by their place on a Hilbert curve
through that space and laid end to end, so a training sequence holds documents
that lie near each other. Sequences are cut from the one long run of tokens;
only the very last may need padding.

Defined results: a null or empty text is a document of just the end token;
documents at the same place keep their stored order; further columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.wordcache import WordCache
from stationflow.session import fresh_dir

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A split never crosses a space that is followed by text.
WORD_START = re.compile(r" (?=\S)")
SPACED = re.compile(r" (?!\S)")
#: The one special token that texts can spell out, and its id.
TEXT_END, TEXT_END_ID = "<|endoftext|>", 50256
HASHED, DIMENSIONS, GRID_BITS = 512, 3, 20


@functools.lru_cache(maxsize=2)
def _tokenizer(ranks_file: str):
    """The encoding, and a cache of words that follow a space."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    widths[list(ranks.values())] = list(map(len, ranks))

    def encode(words):
        """A space before a letter or sign starts a token whatever stands before it, so the words make one text."""
        ids = np.array(encoding.encode_ordinary("".join([" " + word for word in words])), dtype=np.int32)
        return ids, np.searchsorted(np.cumsum(widths[ids]), np.cumsum([len(word.encode()) + 1 for word in words])) + 1

    return encoding, WordCache(encode)


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """Byte-level token ids of a text; where it spells out TEXT_END, that is one token."""
    encoding, cache = _tokenizer(ranks_file)
    ids = []
    for part in text.split(TEXT_END):
        first, *rest = WORD_START.split(part) if SPACED.search(part) else part.split(" ")
        ids += [np.array([TEXT_END_ID], dtype=np.int32), np.array(encoding.encode_ordinary(first), dtype=np.int32), cache.tokens(rest)[0]]
    return np.concatenate(ids[1:])


@functools.lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(7).normal(size=(HASHED, DIMENSIONS))


def place(ids: np.ndarray) -> np.ndarray:
    """A document's point: its hashed token counts, damped and scaled to length one, projected."""
    counts = np.sqrt(np.bincount(ids & (HASHED - 1), minlength=HASHED))
    return counts @ _projection() / max(1.0, float(np.sqrt(counts @ counts)))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points (rows) on a grid of 2**bits cells a side.

    From the highest bit down, each dimension either mirrors the lower bits of
    the first or swaps them with its own; a Gray code of the result gives the order.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            mirror = (axis >> bit & 1).astype(bool)
            swap = np.where(mirror, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(mirror, below, swap)
            axis ^= swap
    for before, axis in zip(x, x[1:]):
        axis ^= before
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "packing")

    def tokenise(batches):
        for batch in batches:
            out = []
            for text in batch["text"]:
                ids = np.append(token_ids(text or "", ranks_file), end_id)
                out.append((len(ids), *place(ids), ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()))
            made = pd.DataFrame(out, columns=["n", "x", "y", "z", "ids"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), made], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.select("doc_id", "text").mapInPandas(tokenise, f"doc_id {id_type}, n long, x double, y double, z double, ids binary")
    tokens.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    axes = ["x", "y", "z"]
    spread = tokens.agg(*[f(a).alias(f"{a}_{name}") for a in axes for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()

    @F.pandas_udf("long")
    def curve(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        scaled = [(v - spread[f"{a}_mean"]) / (spread[f"{a}_std"] or 1.0) for a, v in zip(axes, (x, y, z))]
        cells = (np.tanh(np.stack(scaled, axis=1) / 2) + 1) / 2 * ((1 << GRID_BITS) - 1)
        return pd.Series(hilbert_keys(cells, GRID_BITS))

    def running(batches):
        total = 0
        for batch in batches:
            before = batch["n"].cumsum() - batch["n"] + total
            total += int(batch["n"].sum())
            yield batch[["part", "row", "n"]].assign(before=before)

    ordered = tokens.select("row", "n", curve(*axes).alias("key")).repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    ordered.mapInPandas(running, "part int, row long, n long, before long").write.parquet(f"{folder}/order")
    order = spark.read.parquet(f"{folder}/order")
    base, starts = 0, []
    for part, total in sorted(map(tuple, order.groupBy("part").agg(F.sum("n")).collect())):
        starts.append((part, base))
        base += total
    starts = spark.createDataFrame(starts, "part int, base long")
    order = order.join(F.broadcast(starts), "part").select("row", (F.col("base") + F.col("before")).alias("at"))

    def cut(batches):
        for batch in batches:
            out = []
            for doc, n, raw, at in batch[["doc_id", "n", "ids", "at"]].itertuples(index=False):
                ids = np.frombuffer(raw, dtype="<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    end = min(n, start + length - offset)
                    out.append((doc, start, end - start, ids[start:end].tobytes(), n, sequence, offset))
                    start = end
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return tokens.select("row", "doc_id", "n", "ids").join(order, "row").mapInPandas(
        cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
