"""Near duplicates: an exact Jaccard join of word n-gram sets.

Each document is the set of its n-word shingles. Two sets can only reach the
threshold if they share shingles among the first few of each, in one order for
all. So only those prefixes are indexed. The order puts shingles first that are
rare, judged by how common their words are, and last those that more documents hold
than chance explains (those of passages that many share). A rare shingle is indexed
alone. Frequent ones are indexed in pairs, which fewer documents have in common: the
prefix is made longer until two shingles that a link shares must stand next to each
other in both sets, so a set has no more pairs than shingles in its prefix, whatever
its length. Sets that meet are then compared whole.

Only components are wanted, so a key that many sets share takes two steps: first
every set is compared with the best-placed ones under its first such keys, which
ties most copies together;
then the sets that still meet across components are compared with each other, so
no link is missed. Two sets that share many keys meet under the first of them and hardly
again. They only make a pair if a few bits, each the parity of the shingles that fall on
it, don't already differ too often. More such bits are compared before two sets are
brought together whole, so that hardly any but linked ones are.

Shingles and sets are known by 64-bit hashes. Equal sets are one node
throughout, so copies cost nothing.

Defined results: letters A-Z are lower-cased; a text of fewer than n words is one
shingle; a null text or one without words has no shingles and no links; repeated
rows link like any copies; further columns are ignored; an empty table gives an
empty result. Rows with a null id take part; a component's id is its smallest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm import tables
from stationflow.llm.components import connected_components
from stationflow.llm.filters import membership_filter
from stationflow.session import fresh_dir, remove_own_path

TABLE_BITS = 20
#: The columns that hold a set's parity bits, 64 in each.
PARITY = [f"parity{i}" for i in range(4)]
#: Parity bits by which pairs are judged before whole sets are compared.
SKETCH_BITS = 4096
#: How many of a set's keys before one are looked at, to see whether two sets have met already.
EARLIER = 8
#: Odd multipliers, one for each place in a shingle.
PLACES = np.uint64(0x9E3779B97F4A7C15) * np.arange(1, 512, 2, dtype=np.uint64)


class _WordHashes(dict):
    """Hashes of words, each computed once until many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ values >> np.uint64(32)) * PLACES[0]
    return values ^ values >> np.uint64(29)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.fromiter(map(_WORDS.__getitem__, words), dtype=np.uint64, count=len(words))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n-word shingle in turn; of all words if there are fewer."""
    width = min(n, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    out = hashes[:count] * PLACES[width]
    for at in range(1, width):
        out ^= out >> np.uint64(31)
        out += hashes[at:at + count] * PLACES[width + at]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def cells(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in a count table."""
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def set_id(tokens: np.ndarray) -> int:
    """One hash for a whole set."""
    places = np.arange(1, len(tokens) + 1, dtype=np.uint64)
    return int(mix(np.array([(mix(tokens) * (places * np.uint64(2) + np.uint64(1))).sum() + np.uint64(len(tokens))]))[0].view(np.int64))


def parity_bits(tokens: np.ndarray, width: int = 64 * len(PARITY)) -> np.ndarray:
    """Whether an odd number of a set's hashes falls on each of ``width`` bits (a power of two), 64 to a number.

    Only shingles that one of two sets lacks can make their bits differ, each at most one bit.
    """
    bits = np.bincount((tokens & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


@dataclass(frozen=True)
class Join:
    """Sets link when ``100 * shared >= percent * union``; ``percent`` is at least 75.

    ``frequent``: a shingle counts as frequent when its cell of the count table holds so
    many occurrences more than chance explains. ``compared_at_once``: under a key of more
    sets, components come first.
    """

    n: int = 3
    percent: int = 90
    frequent: int = 32
    compared_at_once: int = 8

    def __post_init__(self):
        if self.percent < 75:  # below, linked sets need not share two neighbouring shingles
            raise ValueError("percent must be at least 75")

    def most_by_chance(self, loads: np.ndarray) -> float:
        """The load that a cell of rare shingles alone hardly exceeds."""
        return loads.mean() + 8 * math.sqrt(loads.mean()) + self.frequent

    def prefix(self, size: int, longer: bool) -> int:
        """How many first shingles must hold a shared one: of the longer set of a link, or of the shorter."""
        if longer:
            return size - -(-self.percent * size // 100) + 1
        return size - -(-2 * self.percent * size // (100 + self.percent)) + 1

    def paired_prefix(self, size: int, longer: bool) -> int:
        """How many first shingles must hold two shared ones that are neighbours in both sets.

        Each shingle that only one set has can part one pair of shared neighbours. So two more
        shared ones than the sets have of these are enough, and they lie within this reach.
        """
        if longer:
            return 2 * size * (100 - self.percent) // 100 + 2
        return 3 * size * (100 - self.percent) // (100 + self.percent) + 2

    def keys(self, tokens: np.ndarray, rank: np.ndarray, often: np.ndarray):
        """Index keys of one set: key, place of its first shingle, how many shared ones may stand before it, and
        whether it also serves as the shorter set of a link.

        ``rank`` tells how common each shingle should be, and ``often`` whether it is frequent.
        """
        size = len(tokens)
        order = np.lexsort((tokens, rank, often))[:self.paired_prefix(size, True)]
        first, often = tokens[order], often[order]
        alone = np.flatnonzero(~often[:self.prefix(size, True)])
        pair = np.flatnonzero(often[:-1])
        return (np.concatenate([mix(first[alone] + PLACES[1]), mix(mix(first[pair] + PLACES[2]) ^ first[pair + 1])]),
                np.concatenate([alone, pair]), np.concatenate([np.zeros_like(alone), pair]),
                np.concatenate([alone < self.prefix(size, False), pair + 1 < self.paired_prefix(size, False)]))

    def within_reach(self, a: str, b: str) -> str:
        """Whether two index entries allow a link, as SQL: what may be shared before and after them is enough, and
        what their parity bits show to differ isn't too much."""
        differing = " + ".join(f"bit_count({a}.{c} ^ {b}.{c})" for c in PARITY)
        return (f"{100 + self.percent} * (least({a}.before, {b}.before) + least({a}.n - {a}.place, {b}.n - {b}.place))"
                f" >= {self.percent} * ({a}.n + {b}.n)"
                f" AND {100 + self.percent} * ({differing}) <= {100 - self.percent} * ({a}.n + {b}.n)")

    def sketches_allow(self, a: str, b: str) -> Column:
        """Whether the sketches of two sets differ on no more bits than linked sets have shingles apart."""

        @F.pandas_udf("boolean")
        def enough(a: pd.Series, b: pd.Series, both: pd.Series) -> pd.Series:
            a, b = (np.frombuffer(b"".join(side), dtype=np.uint64).reshape(len(side), -1) for side in (a, b))
            return (100 + self.percent) * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= (100 - self.percent) * both

        return enough(f"{a}_sketch", f"{b}_sketch", F.col(f"{a}_n") + F.col(f"{b}_n"))


def meet(rows: DataFrame, join: Join) -> DataFrame:
    """Pairs of sets under one key that may link."""
    both = rows.alias("x").join(rows.where("shorter").alias("y"), "key")
    return both.where("x.node <> y.node AND x.n >= y.n").where(join.within_reach("x", "y"))


def with_earlier_keys(rows: DataFrame) -> DataFrame:
    """Index entries with the last few keys that their set has before."""
    before = Window.partitionBy("node").orderBy("place", "key").rowsBetween(-EARLIER, -1)
    return rows.withColumn("earlier", F.collect_list("key").over(before))


def meet_across(rows: DataFrame, join: Join) -> DataFrame:
    """Pairs from two components that may link, hardly any under more than one key.

    All sets have their keys in one order, so linked ones meet under the first that they share.
    """
    return meet(rows, join).where("x.component <> y.component AND NOT arrays_overlap(x.earlier, y.earlier)")


def near_duplicates(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id it is tied to by links)."""
    spark = docs.sparkSession
    folder, working = fresh_dir(spark, "jaccard-join"), fresh_dir(spark, "jaccard-join-working")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stored(name: str, table: DataFrame, folder: str = working) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shared_values = []

    def shared_with_tasks(value):
        shared_values.append(spark.sparkContext.broadcast(value))
        return shared_values[-1]

    def release() -> None:
        """Free what tasks were given, once the tables made with it are stored."""
        while shared_values:
            shared_values.pop().destroy()

    def among(table: DataFrame, column: str, members: DataFrame) -> DataFrame:
        """Rows whose hash may be a member, so that few others are shuffled."""
        held = shared_with_tasks(membership_filter(members))

        @F.pandas_udf("boolean")
        def may_hold(values: pd.Series) -> pd.Series:
            return pd.Series(held.value.may_hold(values.to_numpy()))

        return table.where(may_hold(column))

    def scan(batches):
        """Every document's set, known by its hash, with a sketch where the task first sees it, and the task's counts of
        shingles and words in tables of fixed size."""
        counts, seen = np.zeros((2, 1 << TABLE_BITS), dtype=np.int64), set()
        columns = ["doc_id", "n", "node", "sketch", "slice", "counts"]
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch["text"]:
                words = word_hashes(text)
                tokens = distinct(windows(words, join.n))
                node = set_id(tokens) if len(tokens) else None
                sizes.append(len(tokens))
                nodes.append(node)
                sketches.append(None)
                if node is not None and node not in seen:
                    seen.add(node)
                    sketches[-1] = parity_bits(tokens, SKETCH_BITS).tobytes()
                    np.add.at(counts[0], cells(tokens), 1)
                    np.add.at(counts[1], cells(words), 1)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": sizes, "node": pd.array(nodes, dtype="Int64"), "sketch": sketches}).reindex(columns=columns)
        if seen:
            yield tables.slices(counts).reindex(columns=columns)

    texts = docs.select("doc_id", "text")
    scanned = stored("scan", texts.mapInPandas(scan, f"doc_id {id_type}, n long, node long, sketch binary, {tables.SCHEMA}"), folder)
    documents = scanned.where("slice IS NULL").select("doc_id", "n", "node")
    loads, word_counts = tables.total(scanned.where("slice IS NOT NULL").select("slice", "counts"), (2, 1 << TABLE_BITS))
    # Whole numbers, so that every task orders shingles alike.
    known = shared_with_tasks((loads > join.most_by_chance(loads), np.round(16 * np.log2(word_counts + 1)).astype(np.int32)))

    def index(batches):
        (frequent, common), seen, rows, held = known.value, set(), [], 0

        def frame():
            sizes = [len(r[0]) for r in rows]
            key, place, before, shorter = (np.concatenate([r[at] for r in rows]) for at in range(4))
            return pd.DataFrame({"key": key.view(np.int64), "node": np.repeat([r[4] for r in rows], sizes), "n": np.repeat([r[5] for r in rows], sizes),
                                 "place": place, "before": before, "shorter": shorter,
                                 **dict(zip(PARITY, np.repeat([r[6] for r in rows], sizes, axis=0).T))})

        for batch in batches:
            for text in batch["text"]:
                words = word_hashes(text)
                tokens, at = np.unique(windows(words, join.n), return_index=True)
                if len(tokens) < 2 or (node := set_id(tokens)) in seen:  # a lone shingle only equals itself
                    continue
                seen.add(node)
                rank = sum(common[cells(words[i:len(words) - join.n + 1 + i])] for i in range(join.n))[at]
                rows.append((*join.keys(tokens, rank, frequent[cells(tokens)]), node, len(tokens), parity_bits(tokens)))
                held += len(rows[-1][0])
                if held > 200_000:
                    yield frame()
                    rows, held = [], 0
        if held:
            yield frame()

    entry = "key long, node long, n int, place int, before int, shorter boolean, " + ", ".join(f"{c} long" for c in PARITY)
    entries = stored("index", texts.select("text").mapInPandas(index, entry))
    release()
    shared = entries.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("sets"))
    shared = stored("shared", shared.where("low <> high").select("key", "sets"))
    meeting = stored("meeting", among(entries, "key", shared.select("key")).join(shared, "key"))
    release()
    remove_own_path(spark, f"{working}/index")
    few, many = meeting.where(F.col("sets") <= join.compared_at_once), meeting.where(F.col("sets") > join.compared_at_once)

    pair = [F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")]
    # The best-placed set under a key has the fewest rarer shingles before it; place and id make one number.
    rank = F.shiftleft(F.col("place").cast("long"), 44) + F.shiftrightunsigned("node", 20)
    top = many.groupBy("key").agg(F.min(rank).alias("top"))
    tops = many.join(top, "key").where(rank == F.col("top")).select("key", "node", "n", "place", "before", *PARITY)
    first = F.row_number().over(Window.partitionBy("node").orderBy("place", "key"))
    firsts = many.withColumn("first", first).where(F.col("first") <= join.compared_at_once)
    to_top = firsts.alias("x").join(tops.alias("y"), "key").where("x.node <> y.node").where(join.within_reach("x", "y"))
    pairs = stored("pairs", meet(few, join).select(*pair).union(to_top.select(*pair)).distinct())

    def named(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def whole_sets(name: str, pairs: DataFrame) -> DataFrame:
        """The sets that the pairs name. One document of each brings it along."""
        bearers = documents.join(named(pairs), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        bearing = shared_with_tasks(membership_filter(stored(f"{name}-bearers", bearers.select(F.xxhash64("doc_id").alias("doc")))))

        def sets(batches):
            for batch in batches:
                texts = batch["text"][bearing.value.may_hold(batch["doc"].to_numpy())]
                for at in range(0, len(texts), 256):
                    found = [tokens for text in texts[at:at + 256] if len(tokens := distinct(windows(word_hashes(text), join.n)))]
                    yield pd.DataFrame({"node": pd.Series([set_id(t) for t in found], dtype="int64"), "tokens": [t.view(np.int64) for t in found]})

        whole = stored(f"{name}-sets", texts.select("text", F.xxhash64("doc_id").alias("doc")).mapInPandas(sets, "node long, tokens array<long>"))
        release()
        return whole

    def links(name: str, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose whole sets reach the threshold."""
        sketches = among(scanned.where("sketch IS NOT NULL").select("node", "n", "sketch"), "node", named(pairs))
        sketches = stored(f"{name}-sketches", sketches.dropDuplicates(["node"]))
        one, other = (sketches.toDF(c, f"{c}_n", f"{c}_sketch") for c in "ab")
        pairs = stored(f"{name}-likely", pairs.join(one, "a").join(other, "b").where(join.sketches_allow("a", "b")).select("a", "b"))
        release()
        whole = whole_sets(name, pairs)
        one, other = (whole.toDF(c, f"{c}_tokens") for c in "ab")
        compared = pairs.join(one, "a").join(other, "b").select("a", "b", *(F.size(f"{c}_tokens").alias(f"{c}_n") for c in "ab"),
                                                                F.size(F.array_intersect("a_tokens", "b_tokens")).alias("both"))
        return compared.where(f"100 * both >= {join.percent} * (a_n + b_n - both)").select("a", "b")

    groups = connected_components(links("pairs", pairs))
    release()
    labelled = with_earlier_keys(many.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    labelled = stored("across", labelled.join(split.select("key"), "key"))
    more = links("across", stored("pairs-across", meet_across(labelled, join).select(*pair).distinct()))
    label = labelled.select("node", "component").distinct()
    more = more.join(label.toDF("a", "one"), "a").join(label.toDF("b", "other"), "b").select(F.col("one").alias("a"), F.col("other").alias("b"))
    merged = connected_components(more).toDF("component", "merged")
    release()

    of_node = documents.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    of_node = of_node.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    of_node = stored("nodes", of_node.join(merged, "component", "left").select("node", "first", F.coalesce("merged", "component").alias("component")), folder)
    remove_own_path(spark, working)
    smallest = of_node.groupBy("component").agg(F.min("first").alias("component_id"))
    of_node = of_node.join(smallest, "component").select("node", "component_id")
    return documents.join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
