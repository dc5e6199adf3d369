"""Aligning the tokens of two tokenizers, and how usual each linked pair of tokens is.

Both tokenizers cut the same bytes. Where a token of either ends at the same byte,
the text can be cut; between two neighbouring cuts lies a group, and each token of
the first tokenizer in it is linked with each of the second. The cuts are found by
divide and conquer: in an interval of tokens, take the end nearest to the middle
that bisecting the other side's ends also finds, and go on in both halves; an
interval without such an end is a group.

No token reaches over a space between two words, so both tokenizers end before it.
Texts repeat most of their words: each word is encoded and aligned when it first
comes up, and later places take over its groups and links.

A pair's count is the number of documents that hold it linked. Every document's
distinct pairs are stored once. The most usual pairs fit a table of bounded size
that all tasks look up; all others are joined by pair.

Defined results: null and empty texts, and texts whose bytes a tokenizer changes,
have no tokens; very long texts are aligned whole; every row counts by itself, also
repeated ones; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import packing, pieces
from stationflow.llm.wordcache import _Slots
from stationflow.session import fresh_dir

#: Pairs that tasks look up in memory, 16 bytes each.
USUAL_PAIRS = 1_000_000
BYTES_AT_ONCE, LINKS_AT_ONCE = 1 << 20, 1 << 22
#: Aligned words are forgotten when they take more memory than this; each takes about so much besides its groups and pairs.
WORDS_BYTES, WORD_BYTES = 160 << 20, 200
#: The spaces that no token of either tokenizer reaches over.
WORD_BORDER = re.compile(r"(?<=[^ ]) (?=\S)")


class TokenizerPair:
    """The byte-level tokenizer (first) and the piece tokenizer (second), and their tokens' bytes."""

    def __init__(self, ranks_file: str, model_file: str):
        self.first, _ = packing._tokenizer(ranks_file)
        self.second = pieces.encoder(model_file)
        tokens = self.first.token_byte_values()
        self.first_sizes = np.zeros(self.first.max_token_value + 1, dtype=np.int64)
        self.first_sizes[[self.first.encode_single_token(t) for t in tokens]] = [len(t) for t in tokens]
        model = self.second.model
        names = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(pieces.SPACE, " ").encode() for i, p in names]
        self.second_sizes = np.array([len(b) for b in self.second_bytes], dtype=np.int64)
        self.base = len(self.second_bytes)
        numbers = [b"%d" % i for i in range(max(len(self.first_sizes), self.base))]
        ends = ((b",", len(self.first_sizes)), (b"|", len(self.first_sizes)), (b",", self.base), (b";", self.base))
        text = [number + end for end, size in ends for number in numbers[:size]]
        self.starts = np.cumsum([0, *(size for _, size in ends)])
        #: Each id's digits with what may follow it, filled up with zero bytes.
        self.text = np.array(text).view(np.uint8).reshape(len(text), -1)
        self.text_sizes = np.array(list(map(len, text)))
        self.keys = len(self.first_sizes) * self.base
        normal = self.second.normalise
        self.by_word = self.second.by_word and normal.leading_space and not normal.units and not normal.single_spaces
        self.aligned = AlignedWords(self)

    def split(self, text: str | None) -> list[str]:
        """The text's words, each of which follows a space; the whole text if the piece tokenizer may change or join them."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        return WORD_BORDER.split(text) if packing.SPACED.search(" " + text) else text.split(" ")

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both for each word, or none if the second's bytes aren't those of the word after a space."""
        spaced = [" " + word for word in words]
        second = self.second.model.encode(words, num_threads=1)
        same = [b"".join(map(self.second_bytes.__getitem__, ids)) == word.encode() for ids, word in zip(second, spaced)]
        return ([self.first.encode_ordinary(word) if kept else [] for word, kept in zip(spaced, same)],
                [ids if kept else [] for ids, kept in zip(second, same)])


class AlignedWords:
    """The alignment of every word asked for so far, under the word's number."""

    def __init__(self, tools: TokenizerPair):
        self.tools = tools
        self.clear()

    def clear(self) -> None:
        self.slots = _Slots()
        self.size = 0
        #: Each word's groups as text.
        self.groups: list[bytes] = []
        #: For each word: tokens of both, groups, links, and where its pairs start and end.
        self.facts = np.empty((6, 1 << 16), dtype=np.int64)
        #: Distinct pairs of linked tokens, and how many links each has.
        self.pairs = np.empty((2, 1 << 16), dtype=np.uint32 if self.tools.keys < 1 << 32 else np.int64)

    def find(self, words: list[str]) -> np.ndarray:
        """The words' numbers."""
        if self.size > WORDS_BYTES:
            self.clear()
        known = len(self.slots)
        at = np.fromiter(map(self.slots.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self.slots) > known:
            self._add(list(itertools.islice(reversed(self.slots), len(self.slots) - known))[::-1])
        return at

    def _add(self, words: list[str]) -> None:
        """Align new words. Joined, they are one interval to cut: all end at a common end."""
        tools, known = self.tools, len(self.groups)
        ids = tools.encode(words)
        n_a, n_b = (np.fromiter(map(len, side), dtype=np.int64, count=len(words)) for side in ids)
        a, b = (np.fromiter(itertools.chain.from_iterable(side), dtype=np.int64, count=n.sum()) for side, n in zip(ids, (n_a, n_b)))
        cut_a, cut_b = common_cuts(np.cumsum(tools.first_sizes[a]), np.cumsum(tools.second_sizes[b]))
        in_group_a, in_group_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        word_a = np.repeat(np.arange(len(words)), n_a)
        links = np.zeros(len(words), dtype=np.int64)
        np.add.at(links, word_a[cut_a], in_group_a * in_group_b)

        pairs, times = linked_pairs(word_a * tools.keys + a * tools.base, b, cut_a, cut_b)
        used = self.facts[5, known - 1] if known else 0
        borders = used + np.searchsorted(pairs, np.arange(len(words) + 1) * tools.keys)
        self.pairs = _extended(self.pairs, used, np.stack([pairs % tools.keys, times]))
        groups = np.bincount(word_a[cut_a], minlength=len(words))
        self.facts = _extended(self.facts, known, np.stack([n_a, n_b, groups, links, borders[:-1], borders[1:]]))

        # The groups as text: the first's ids of each group stand before the second's.
        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[cut_a] = last_b[cut_b] = 1
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.repeat(cut_b + 1 - in_group_b, in_group_a)] = a + tools.starts[last_a]
        codes[np.arange(len(b)) + np.repeat(cut_a + 1, in_group_b)] = b + tools.starts[2 + last_b]
        text = tools.text[codes].ravel()
        text = text[text != 0].tobytes()
        ends = np.append(0, np.cumsum(tools.text_sizes[codes]))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        self.groups += [text[start:end] for start, end in itertools.pairwise(ends)]
        self.size += len(text) + 2 * self.pairs.itemsize * len(pairs) + WORD_BYTES * len(words) + sum(map(len, words))


def _extended(table: np.ndarray, used: int, columns: np.ndarray) -> np.ndarray:
    """The table with further columns after those in use."""
    end = used + columns.shape[1]
    if end > table.shape[1]:
        table = np.concatenate([table[:, :used], np.empty((len(table), max(end, used + used // 2) - used), table.dtype)], axis=1)
    table[:, used:end] = columns
    return table


@functools.lru_cache(maxsize=1)
def tokenizer_pair(ranks_file: str, model_file: str) -> TokenizerPair:
    return TokenizerPair(ranks_file, model_file)


def common_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising arrays of ends where both hold the same end, in order.

    All intervals of one depth are worked on together. Each tries the end in its middle, then those
    next to it by turns, until bisecting the other side's ends finds one of them.
    """
    found = []
    low, high = np.array([0]), np.array([len(first)])
    tried = np.zeros(1, dtype=np.int64)
    while len(low):
        open_ = tried < high - low
        low, high, tried = low[open_], high[open_], tried[open_]
        size = high - low
        step = (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        at = low + (size - 1) // 2 + step
        other = np.searchsorted(second, first[at])
        shared = second[np.minimum(other, len(second) - 1)] == first[at]
        found.append(np.stack([at[shared], other[shared]]))
        # Ends between the middle and the cut have been tried without success, so neither half holds them.
        cut, reach = at[shared], np.abs(step[shared])
        middle = low[shared] + (size[shared] - 1) // 2
        left_end = np.where(cut <= middle, cut, middle - (reach - 1))
        right_start = np.where(cut >= middle, cut + 1, middle + reach + 1)
        low = np.concatenate([low[~shared], low[shared], right_start])
        high = np.concatenate([high[~shared], left_end, high[shared]])
        tried = np.concatenate([tried[~shared] + 1, np.zeros(2 * len(cut), dtype=np.int64)])
    cuts = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    return tuple(cuts[:, np.argsort(cuts[0])])


def linked_pairs(first: np.ndarray, second: np.ndarray, first_cuts: np.ndarray, second_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sums of two linked tokens' numbers, in order, with how many links each has."""
    first_sizes, second_sizes = np.diff(first_cuts, prepend=-1), np.diff(second_cuts, prepend=-1)
    links = np.cumsum(first_sizes * second_sizes)
    if not len(links):
        return links, links
    pairs, times = [], []
    start = 0
    while start < len(links):
        done = links[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(links, done + LINKS_AT_ONCE, side="right")))
        a = first[first_cuts[start] - first_sizes[start] + 1:first_cuts[end - 1] + 1]
        b = second[second_cuts[start] - second_sizes[start] + 1:second_cuts[end - 1] + 1]
        if end == start + 1:  # one group, maybe a very large one: pair distinct ids only
            (a, a_times), (b, b_times) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
            pairs.append((a[:, None] + b).ravel())
            times.append(np.multiply.outer(a_times, b_times).ravel())
        else:
            wide = np.repeat(second_sizes[start:end], first_sizes[start:end])
            begins = np.repeat(np.cumsum(second_sizes[start:end]) - second_sizes[start:end], first_sizes[start:end])
            each = np.arange(wide.sum()) + np.repeat(begins - np.cumsum(wide) + wide, wide)
            found, n = np.unique(np.repeat(a, wide) + b[each], return_counts=True)
            pairs.append(found)
            times.append(n)
        start = end
    if len(pairs) == 1:
        return pairs[0], times[0]
    pairs, where = np.unique(np.concatenate(pairs), return_inverse=True)
    return pairs, np.bincount(where, np.concatenate(times)).astype(np.int64)


def _align(texts: list[str | None], tools: TokenizerPair) -> dict[str, list]:
    """Columns of the alignment of each text, put together from its words."""
    words = [tools.split(text) for text in texts]
    doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    aligned = tools.aligned
    at = aligned.find(list(itertools.chain.from_iterable(words)))
    changed = np.zeros(len(texts), dtype=bool)
    changed[doc[aligned.facts[0, at] == 0]] = True  # one word without tokens leaves its text without any
    at, doc = at[~changed[doc]], doc[~changed[doc]]
    facts = aligned.facts[:, at]
    borders = np.searchsorted(doc, np.arange(len(texts) + 1))
    sums = np.diff(np.append(np.zeros((4, 1), np.int64), np.cumsum(facts[:4], axis=1), axis=1)[:, borders], axis=1)

    starts, sizes = facts[4], facts[5] - facts[4]
    links = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    pairs = np.repeat(doc * tools.keys, sizes) + aligned.pairs[0, links]
    order = np.argsort(pairs)
    pairs = pairs[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1))
    times = np.add.reduceat(aligned.pairs[1, links[order]], new, dtype=np.int64) if len(new) else new
    pairs = pairs[new]
    ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * tools.keys).tolist()
    pairs, times = (pairs % tools.keys).astype("<u4" if tools.keys < 1 << 32 else "<u8"), times.astype("<u4")

    at = at.tolist()
    groups = [b"".join(map(aligned.groups.__getitem__, at[start:end])) for start, end in itertools.pairwise(borders.tolist())]
    return {**dict(zip(("n_a", "n_b", "n_groups", "n_links"), sums)),
            "groups_sha256": [hashlib.sha256(memoryview(text)[:-1]).hexdigest() if text else "" for text in groups],
            "pairs": [pairs[start:end].tobytes() for start, end in itertools.pairwise(ends)],
            "times": [times[start:end].tobytes() for start, end in itertools.pairwise(ends)]}


def _numbers(column: pa.Array, item: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """A column of packed numbers as one array, and how many each row has."""
    parts = column.to_pylist()
    values = np.frombuffer(b"".join(parts), dtype=item)
    return values, np.array([len(p) for p in parts]) // np.dtype(item).itemsize


def _alignments(docs: DataFrame, ranks_file: str, model_file: str, folder: str) -> DataFrame:
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches):
        tools = tokenizer_pair(ranks_file, model_file)
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"]
            start = size = 0
            for at, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= BYTES_AT_ONCE or at == len(texts):
                    found = _align(texts[start:at], tools)
                    yield pa.RecordBatch.from_arrays([ids[start:at], *(pa.array(found[name]) for name in names)], names=["doc_id", *names])
                    start, size = at, 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary",
    ).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _pair_counts(aligned: DataFrame, item: str, folder: str) -> DataFrame:
    """pair, n: how many documents hold each pair; tasks add up their own documents first."""

    def run(batches):
        for batch in batches:
            pairs, n = np.unique(_numbers(batch["pairs"], item=item)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    aligned.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(folder)
    return aligned.sparkSession.read.parquet(folder)


def _least_usual(counts: DataFrame, room: int) -> int:
    """The smallest power of two that at most ``room`` pairs reach."""
    bits = F.length(F.bin("n"))
    sizes = dict(map(tuple, counts.groupBy(bits.alias("bits")).count().collect()))
    least, held = 64, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= room:
        least -= 1
        held += sizes.get(least, 0)
    return 1 << least - 1


def align_tokenizers(docs: DataFrame, ranks_file: str, model_file: str, usual_pairs: int = USUAL_PAIRS) -> DataFrame:
    """Per document: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is its first token's
    most usual one), count_sum (of all links' pair counts), groups_sha256 (digest of ``a1,a2|b1;a3|b2,b3``)."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token-alignment")
    tools = tokenizer_pair(ranks_file, model_file)
    item = "<u4" if tools.keys < 1 << 32 else "<u8"
    aligned = _alignments(docs, ranks_file, model_file, f"{folder}/aligned")
    counts = _pair_counts(aligned, item, f"{folder}/counts").withColumn("token", F.expr(f"pair div {tools.base}"))

    # At most one row for every entry of the first tokenizer's vocabulary.
    highest = F.broadcast(counts.groupBy("token").agg(F.max("n").alias("highest")))
    counts = counts.join(highest, "token").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    least = _least_usual(counts, usual_pairs)
    usual = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast([usual[name].to_numpy() for name in ("pair", "n", "best")])
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches):
        known, known_n, known_best = table.value
        for batch in batches:
            pairs, sizes = _numbers(batch["pairs"], item)
            pairs, times = pairs.astype(np.int64), _numbers(batch["times"])[0].astype(np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.searchsorted(known, pairs)
            hit = at < len(known)
            hit[hit] = known[at[hit]] == pairs[hit]
            at, best, sums = at[hit], np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            np.add.at(sums, row[hit], known_n[at] * times[hit])
            np.add.at(best, row[hit], known_best[at] * times[hit])
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=len(sizes)))]).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(pairs[~hit]), pa.array(times[~hit])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(best), pa.array(sums), pa.ListArray.from_arrays(pa.array(ends), others)],
                names=[*kept, "n_best", "count_sum", "others"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)
    aligned.mapInArrow(
        look_up, f"{fields}, n_best long, count_sum long, others array<struct<pair: long, times: long>>").write.parquet(f"{folder}/sums")
    table.unpersist()
    found = spark.read.parquet(f"{folder}/sums")

    rare = counts.where(F.col("n") < least)
    rest = found.select("row", F.inline("others")).join(rare, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum"))
    return found.join(rest, "row", "left").select(
        *kept[1:-1], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
