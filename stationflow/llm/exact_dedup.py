"""Exact duplicates by an exchange of compressed fingerprints.

1. Every partition sorts the 64-bit fingerprints of its texts and sends each
   range of them, Golomb-coded, to the range's owner.
2. Owners answer each message with a bitmap of the fingerprints that occur in
   more than one text.
3. Only texts whose fingerprint was marked are shuffled, and grouped by their
   bytes, so equal fingerprints never decide.

A filter of bounded size carries the marked fingerprints to the texts. When it
fills up, more texts than needed are shuffled; the result stays the same.

Defined results: a null text counts as empty, and empty texts are copies of
each other; of equal texts the row with the largest doc_id stays, null ids rank
lowest, and rows that repeat both id and text share one verdict; further
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import golomb
from stationflow.llm.filters import membership_filter
from stationflow.session import fresh_dir

MESSAGE = "owner long, sender long, n long, width int, unary binary, low binary, repeated binary"


def _messages(owners: int):
    """Code a partition's distinct fingerprints per owner; flag those it holds more than once."""

    def send(batches):
        parts = [b["fingerprint"].to_numpy() for b in batches]
        if not parts:
            return
        values, counts = np.unique(np.concatenate(parts).view(np.uint64), return_counts=True)
        owner = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        sender = TaskContext.get().partitionId()
        for start, end in zip(cuts, [*cuts[1:], len(values)]):
            width, unary, low = golomb.encode(values[start:end])
            repeated = np.packbits(counts[start:end] > 1).tobytes()
            yield pd.DataFrame([(int(owner[start]), sender, int(end - start), width, unary, low, repeated)],
                               columns=["owner", "sender", "n", "width", "unary", "low", "repeated"])

    return send


def _values(row) -> np.ndarray:
    return golomb.decode(row.n, row.width, row.unary, row.low)


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """One owner's answer: per message, a bitmap of fingerprints found in more than one text."""
    rows = list(messages.itertuples(index=False))
    held = [_values(r) for r in rows]
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    shared = values[counts > 1]
    out = []
    for row, own in zip(rows, held):
        repeated = np.unpackbits(np.frombuffer(row.repeated, dtype=np.uint8), count=row.n).astype(bool)
        out.append((row.owner, row.sender, np.packbits(repeated | np.isin(own, shared)).tobytes()))
    return pd.DataFrame(out, columns=["owner", "sender", "duplicates"])


def _marked(batches):
    """The fingerprints that a message's answer marks."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            bits = np.unpackbits(np.frombuffer(row.duplicates, dtype=np.uint8), count=row.n).astype(bool)
            yield pd.DataFrame({"fingerprint": _values(row)[bits].view(np.int64)})


def exact_duplicates(docs: DataFrame, hashes_per_owner: int = 1 << 20, max_filter_bits: int = 27) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``hashes_per_owner`` sets how many fingerprints one owner compares;
    ``max_filter_bits`` bounds the filter at two to that power of bits.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("fingerprint"))
    folder = fresh_dir(spark, "exact-dedup")
    hashed.select(
        "doc_id", "fingerprint", F.unhex(F.sha2("text", 256)).alias("sha"),
    ).write.parquet(f"{folder}/hashes")
    rows = spark.read.parquet(f"{folder}/hashes")
    owners = rows.count() // hashes_per_owner + 1

    rows.select("fingerprint").mapInPandas(_messages(owners), MESSAGE).write.parquet(f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages")
    answers = messages.groupBy("owner").applyInPandas(_answer, "owner long, sender long, duplicates binary")
    messages.join(answers, ["owner", "sender"]).mapInPandas(_marked, "fingerprint long").write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")

    chosen = spark.sparkContext.broadcast(membership_filter(marked, max_filter_bits))

    @F.pandas_udf("boolean")
    def maybe_marked(fingerprint: pd.Series) -> pd.Series:
        return pd.Series(chosen.value.may_hold(fingerprint.to_numpy()))

    suspects = hashed.where(maybe_marked("fingerprint"))
    same_bytes = suspects.groupBy("fingerprint", "text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    groups = same_bytes.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("sha"), "group_size", "keep_id")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "sha", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
