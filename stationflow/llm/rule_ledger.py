"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a policy (a versioned set of rules) is a bit
test, and the effect of adding or dropping a rule is a sum over bit patterns;
neither reads the texts again.

Defined results: a null text has no words, so every measurement is 0 and only
``few_words`` fails; further columns are ignored; repeated rows each get a
verdict; an empty table gives an empty ledger.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are separated by these ASCII characters.
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS, SMALL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"

#: A rule's place is its bit; new rules are added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "n_words > 0 AND (word_chars < 3 * n_words OR word_chars > 10 * n_words)",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > n_words",
    "repeated_lines": "2 * dup_line_bytes > line_bytes",
    "capitals": "10 * n_capitals > 3 * n_letters",
}
BASE = ("few_words", "repeated_windows")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_dup_lines", "line_bytes", "dup_line_bytes",
            "n_repeat_words", "n_capitals", "n_letters")


def bits(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A named set of rules; a document is kept when it fails none of them."""

    version: str
    rules: tuple[str, ...] = tuple(RULES)

    @property
    def mask(self) -> int:
        return bits(self.rules)


STRICT = Policy("strict-1")


def words_in_repeated_windows(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if not line.isspace() and line]

    def count(characters):
        return len(raw) - len(raw.translate(None, characters))

    distinct, line_bytes, capitals = set(lines), sum(map(len, lines)), count(CAPITALS)
    return (
        len(words), len(text or "") - count(WHITE_SPACE.encode()), count(SYMBOLS), count(b"!"),
        len(lines) - len(distinct), line_bytes, line_bytes - sum(map(len, distinct)), words_in_repeated_windows(words), capitals, capitals + count(SMALL),
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, every measurement, and ``failed`` with a bit for each failed rule."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measurements(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in text], columns=list(MEASURES))

    failed = " | ".join(f"IF({test}, {1 << bit}L, 0L)" for bit, test in enumerate(RULES.values()))
    measured = docs.select("doc_id", measurements("text").alias("m")).select("doc_id", "m.*")
    return measured.withColumn("failed", F.expr(failed))


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents that fail it, documents that fail nothing else,
    and how many the policy would keep without it."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).cast("long").alias("bit")) for r in policy.rules]))
    each = patterns.select("failed", "count", rules.alias("r")).select("failed", "count", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("fail_only_this"),
        F.sum(F.when((F.col("failed") == 0) | (F.col("failed") == F.col("bit")), F.col("count")).otherwise(0)).alias("kept_without"),
    ).withColumn("policy", F.lit(policy.version))
