"""Chat formatting: one training example per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context, and only its text is trainable. Turns after the last assistant turn
(and conversations without one) form a closing example without a trainable
span, so the formatted output holds every turn.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. Control strings inside texts are escaped and
can be read back: ``<`` followed by any number of backslashes and ``|`` takes
one more backslash, so an escaped text never holds ``<|``.

Defined results: a null role or text counts as empty; turns are ordered by
turn, then role and text, nulls first; repeated rows stay; an empty table gives
an empty result; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stays on its line: percent signs and line breaks are written as codes."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example, n_turns, text, loss_start, loss_end.

    ``text`` holds the first ``n_turns`` turns; characters ``loss_start`` up to
    ``loss_end`` of it are trainable (equal in the closing example).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"), text.alias("text"),
            F.concat(head, escape(text), F.lit(END)).alias("written"),
            F.length(head).alias("head"),
        ).alias("t"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    each = grouped.select("conv_id", "turns", F.posexplode("turns").alias("at", "t"))
    reply = F.col("t.role") == "assistant"
    each = each.where(reply | (F.col("at") == F.size("turns") - 1))
    context = F.array_join(F.slice(F.col("turns.written"), F.lit(1), F.col("at")), "")
    start = F.length("context") + F.col("t.head")
    whole = F.length("context") + F.length("t.written")
    return each.withColumn("context", context).select(
        "conv_id",
        F.col("at").cast("long").alias("example"),
        (F.col("at") + 1).cast("long").alias("n_turns"),
        F.concat("context", "t.written").alias("text"),
        F.when(reply, start).otherwise(whole).cast("long").alias("loss_start"),
        F.when(reply, whole - len(END)).otherwise(whole).cast("long").alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.split(text, r"<\|im_end\|>\n")
    parts = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part):
        body = F.substring(part, len(START) + 1, 2**31 - 1)
        role = F.substring_index(body, "\n", 1)
        rest = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape_role(role).alias("role"), unescape(rest).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turn count and
    digest of all turns, length and digest of the trainable texts in order, and
    the characters written."""
    loss = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    by_conv = examples.withColumn("loss", loss).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("all"),
        F.array_sort(F.collect_list(F.struct("example", "loss"))).alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    by_conv = by_conv.withColumn("turns", read_turns(F.col("all"))).withColumn("loss", F.array_join("loss.loss", ""))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return by_conv.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
