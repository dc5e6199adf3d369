"""From raw documents to training sequences.

Five stages, each reading what the one before it wrote: documents of low quality
go, then exact copies, then near copies; personal data is replaced; what is left
is packed into sequences. The first four return documents with the columns that
came in, the last returns the pieces of the sequences.

Defined results: every row counts by itself, also where ids repeat or are null;
of copies with the same id one stays. Null and empty texts are scored like any
other; those that stay past the classifier are copies of each other. An empty
table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import byte_cnn, exact_dedup, jaccard_join, packing, surrogates
from stationflow.llm.filters import membership_filter
from stationflow.llm.queries import SURROGATE_KEY, tokenizer_file
from stationflow.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, scores low."""
    model = byte_cnn.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(byte_cnn.quality_score(F.col("text"), model) >= byte_cnn.KEEP)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows, each with a number of its own, stored so that the numbers stay."""
    folder = fresh_dir(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _keep_one(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Of each group (_row, group) only the row that ``best`` names, and all rows without a group."""
    spark = rows.sparkSession
    folder = fresh_dir(spark, "corpus-dropped")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group").agg(best.alias("_row"))
    groups.join(kept.select("_row"), "_row", "left_anti").select("_row").write.parquet(folder)
    dropped = spark.read.parquet(folder)
    held = spark.sparkContext.broadcast(membership_filter(dropped.select(F.xxhash64("_row").alias("hash"))))

    @F.pandas_udf("boolean")
    def may_go(hashes: pd.Series) -> pd.Series:
        return pd.Series(held.value.may_hold(hashes.to_numpy()))

    # Only texts that may go are shuffled to find out.
    doubtful = may_go(F.xxhash64("_row"))
    return rows.where(~doubtful).union(rows.where(doubtful).join(dropped, "_row", "left_anti").select(rows.columns)).drop("_row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    rows = _numbered(spark, docs)
    groups = exact_dedup.exact_duplicates(_by_number(rows)).where("group_size > 1")
    return _keep_one(rows, groups.selectExpr("doc_id AS _row", "keep_id AS group"), F.max(F.struct("doc_id", "_row"))["_row"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of texts that share four fifths of their five-word shingles, keep the one with the smallest id."""
    rows = _numbered(spark, docs)
    groups = jaccard_join.near_duplicates(_by_number(rows), jaccard_join.Join(n=5, percent=80))
    smallest = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row"))["_row"]
    return _keep_one(rows, groups.selectExpr("doc_id AS _row", "component_id AS group"), smallest)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, and count characters anew."""
    out = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents end to end, neighbours together, in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written to the shared folder."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
