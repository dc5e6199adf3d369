"""Licence notices in texts: named phrases, and an exact join with known notices.

A text is cut into blocks at line breaks and ends of sentences. A block matches a
notice if it holds at least ``threshold`` of the notice's distinct words. The join
finds every such pair without comparing each block with each notice: words are
ordered from rare to frequent over all documents, a notice is indexed under as many
of its rarest words as one match must touch, and a pair goes on only if block and
notice have enough words, and enough words left after the one they met under.
Where one matching notice holds all words of another, the larger one counts.

Defined results: a null or empty text has no words and no labels; very long texts
are read whole; every row counts by itself, also repeated ones; further columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import fresh_dir

#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: The telling passage of common licence notices, by label.
NOTICES = [
    ("agpl", "under the GNU Affero General Public License"),
    ("apache", "licensed under the Apache License"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "under the BSD license"),
    ("cc-by", "licensed under CC BY"),
    ("cc-by", "licensed under a Creative Commons Attribution license"),
    ("cc-by-nc", "licensed under CC BY NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial license"),
    ("cc-by-nc-nd", "licensed under CC BY NC ND"),
    ("cc-by-nc-sa", "licensed under CC BY NC SA"),
    ("cc-by-nd", "licensed under CC BY ND"),
    ("cc-by-sa", "licensed under CC BY SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike license"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the MIT license"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]
THRESHOLD = 0.9

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_BLOCKS = r"[\r\n]+|[.!?;:]\s+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other."""
    parts = phrase.split()

    def starts_here(at: Column) -> Column:
        found = F.get(words, at) == parts[0]
        for step, part in enumerate(parts[1:], 1):
            found &= F.get(words, at + step) == part
        return F.coalesce(found, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size(words)), starts_here)


def _matches(blocks: DataFrame, notices: list[tuple[str, str]], threshold: float, order: dict[str, int]) -> DataFrame:
    """row, labels and score of every row with a block (``block``, an array of known words) that matches a notice."""
    spark = blocks.sparkSession
    sets = [frozenset(order[w] for w in re.findall(WORD, text.lower())) for _, text in notices]
    index = []
    for number, (label, _) in enumerate(notices):
        rarest_first = sorted(sets[number])
        needed = math.ceil(threshold * len(rarest_first))
        larger = [n for n, other in enumerate(sets) if sets[number] < other]
        for place in range(len(rarest_first) - needed + 1):
            index.append((rarest_first[place], place, number, label, rarest_first, needed, larger))
    index = spark.createDataFrame(
        index, "word int, place int, notice int, label string, notice_words array<int>, needed int, larger array<int>")

    ranks = F.create_map(*[F.lit(v) for pair in order.items() for v in pair])
    ranked = blocks.select("row", "at", F.sort_array(F.transform("block", lambda w: ranks[w])).alias("words"))
    met = ranked.select("row", "at", "words", F.posexplode("words").alias("before", "word")).join(F.broadcast(index), "word")
    left = F.least(F.size("words") - F.col("before"), F.size("notice_words") - F.col("place"))
    common = F.size(F.array_intersect("words", "notice_words"))
    found = met.where(left >= F.col("needed")).withColumn("common", common).where("common >= needed")
    # One block matches at most all notices, so these groups are small.
    per_block = found.groupBy("row", "at").agg(
        F.collect_set("notice").alias("notices"),
        F.collect_set(F.struct("label", "larger", (F.col("common") / F.size("notice_words")).alias("share"))).alias("found"))
    own = F.filter("found", lambda f: ~F.arrays_overlap(f["larger"], F.col("notices")))
    return per_block.select("row", F.explode(own).alias("f")).groupBy("row").agg(
        F.collect_set("f.label").alias("found_labels"), F.max("f.share").alias("score"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per document: doc_id, n_words, n_base (places of phrases), first_word and last_word (their first and last
    start, in words), base_labels, labels (those of notices too; arrays), score (the best share of a notice found)."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "license-scan")
    known = sorted({word for _, text in notices for word in re.findall(WORD, text.lower())})
    fewest = min(math.ceil(threshold * len(set(re.findall(WORD, text.lower())))) for _, text in notices)

    text = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    vocabulary = F.array(*map(F.lit, known))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.when(F.col("text").rlike("|".join(p.split()[-1] for p in phrases)), F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("words"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.transform(F.split("text", BETWEEN_BLOCKS), lambda b: F.array_intersect(F.split(b, BETWEEN_WORDS), vocabulary)).alias("blocks"),
    )
    places = {phrase: _places(F.col("words"), phrase) for phrase in phrases}
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        F.array(*[F.coalesce(found, F.array().cast("array<int>")) for found in places.values()]).alias("places"),
        F.array_distinct(F.flatten("blocks")).alias("seen"),
        F.filter("blocks", lambda b: F.size(b) >= fewest).alias("blocks"),
    )
    rows.write.parquet(folder)
    rows = spark.read.parquet(folder)

    counts = dict(map(tuple, rows.select(F.explode("seen").alias("word")).groupBy("word").count().collect()))
    order = {word: rank for rank, word in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}
    matches = _matches(rows.select("row", F.posexplode("blocks").alias("at", "block")), notices, threshold, order)

    names = [F.when(F.size(F.col("places")[n]) > 0, F.lit(label)) for n, label in enumerate(phrases.values())]
    starts = F.flatten("places")
    return rows.join(matches, "row", "left").select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("base_labels"),
        F.array_sort(F.array_distinct(F.array_compact(F.concat(
            F.array(*names), F.coalesce("found_labels", F.array().cast("array<string>")))))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
