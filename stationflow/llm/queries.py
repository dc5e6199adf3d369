"""The operators over stored tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import (
    byte_cnn,
    class_lm,
    exact_dedup,
    jaccard_join,
    license_scan,
    packing,
    pieces,
    rule_ledger,
    source_divergence,
    surrogates,
    token_alignment,
)

#: The key of runs that share their surrogates; a deployment passes its own secret to the operator.
SURROGATE_KEY = "documents"


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def _fold(folds: int = 5) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_documents(spark, folder, "doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, neighbours together; each piece with a checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded into pieces and decoded again: digests of the ids and of the decoded text."""
    docs = _documents(spark, folder, "doc_id", "text")
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), read_back=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the strict policy."""
    ledger = rule_ledger.apply_policy(rule_ledger.rule_ledger(_documents(spark, folder, "doc_id", "text")), rule_ledger.STRICT)
    base = F.lit(rule_ledger.Policy("base", rule_ledger.BASE).mask)
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failed").bitwiseAND(base) != 0).alias("base_failed"), "kept", "failed",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality; labels of fold 0 are held out of training."""
    docs = _documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = byte_cnn.train_quality_model(docs, labels.where(_fold() != 0))
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), byte_cnn.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= byte_cnn.KEEP).cast("int"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of texts that share nine tenths of their three-word shingles."""
    return jaccard_join.near_duplicates(_documents(spark, folder, "doc_id", "text"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data replaced by keyed surrogates."""
    return surrogates.replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), SURROGATE_KEY)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under the class model, and under plain word counts; fold 1 is held out."""
    docs = _documents(spark, folder, "doc_id", "text")
    model = class_lm.train(docs.where(_fold() != 1))
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(model.tokens + 0.5 * (model.types + 1)))
    return class_lm.score(docs, model).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score",
    )


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of every other source of its language, and by which terms."""
    return source_divergence.source_divergence(_documents(spark, folder, "lang", "source", "text"))


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' byte-level tokens aligned with their pieces."""
    return token_alignment.align_tokenizers(
        _documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the licences that their phrases and notices name."""
    found = license_scan.scan_licenses(_documents(spark, folder, "doc_id", "text"))
    return found.withColumns({name: F.array_join(name, ",") for name in ("base_labels", "labels")})
