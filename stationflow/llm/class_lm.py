"""A class-based bigram language model over words.

Exchange clustering assigns words to classes so that a word's class says as
much as possible about the next one. A text's probability is the product of its
class transitions and of each word's share of its class:

    P(word | previous) = P(class | previous class) * P(word | class)

Every word seen often enough is clustered on its own, so their number grows with
the texts; rarer words go by their last two letters, which also places words never
seen in training. The most frequent words are exchanged one by one in memory and
give the classes their start. Then, sweep after sweep, the classes next to each
other word are counted over all texts, and it moves to where they are likeliest.

Counts, transitions and class sizes come from every training text. Within a class
every word has half a count more than seen, and unseen words together have one half.

Words are lower-cased (A-Z) and divided by ASCII white space; each text ends with
an end token. Words are known by 64-bit hashes.

Defined results: a null or empty text is the end token alone; repeated rows
count again in training and each get a score; further columns are ignored; an
empty table gives an empty result; without training texts every word is unseen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm import tables
from stationflow.llm.wordcache import WordCache
from stationflow.session import fresh_dir

#: A word no text can hold.
END = b" "
#: Items that one task places at a time, and the gain in log likelihood a token below which sweeps end.
RANGE, LEAST_GAIN = 4096, 1e-3


def words_of(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


def _suffix(word: bytes) -> str:
    """The last two characters."""
    return word[-8:].decode(errors="ignore")[-2:]


def exchange_clusters(follows: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Assign items to classes by exchange; ``follows[i, j]`` counts item j after item i.

    One item after another moves to the class that raises the likelihood of the
    class bigrams most, until a sweep moves none. Items start dealt out by rank.
    """
    follows = follows.astype(np.float64)
    count = len(follows)
    own = np.arange(count) % classes

    def f(x):
        return x * np.log(np.maximum(x, 1))

    member = np.eye(classes)[own]
    table = member.T @ follows @ member
    for _ in range(sweeps):
        moved = 0
        for item in range(count):
            member[item] = 0
            after, before, itself = follows[item] @ member, follows[:, item] @ member, follows[item, item]
            old = own[item]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # Wherever the item goes, its neighbours' classes gain its counts in their sums.
            rows, columns, corner = table.sum(axis=1) + before, table.sum(axis=0) + after, table.diagonal()
            gain = (f(table + after) - f(table)).sum(axis=1) + (f(table + before[:, None]) - f(table)).sum(axis=0)
            gain += f(corner + after + before + itself) + f(corner) - f(corner + after) - f(corner + before)
            gain -= f(rows + after.sum() + itself) - f(rows) + f(columns + before.sum() + itself) - f(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            member[item, new], own[item] = 1, new
            moved += new != old
        if not moved:
            break
    return own


def likelihood(table: np.ndarray) -> float:
    """The part of the texts' log likelihood that depends on the classes, from their bigram counts."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for sign, x in ((1, table), (-1, table.sum(axis=0)), (-1, table.sum(axis=1))))


def likeliest_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each item (row), the class that suits its neighbours' classes best.

    ``after`` and ``before`` count the classes next to it; in its own class the
    item's share of the class bigrams ``table`` is left out.
    """
    def log(x):
        return np.log(np.maximum(x, 0) + 0.5)

    follow, lead, every = after.sum(axis=1), before.sum(axis=1), np.arange(len(own))
    fit = after @ log(table).T + before @ log(table)
    fit -= follow[:, None] * log(table.sum(axis=1)) + lead[:, None] * log(table.sum(axis=0))
    fit[every, own] = ((after * log(table[own] - after)).sum(axis=1) + (before * log(table.T[own] - before)).sum(axis=1)
                       - follow * log(table.sum(axis=1)[own] - follow) - lead * log(table.sum(axis=0)[own] - lead))
    best = fit.argmax(axis=1)
    return np.where(fit[every, best] > fit[every, own] + 1e-9, best, own)


@dataclass
class ClassModel:
    """``counts`` (word, count) holds all training words.

    frequent: hashes of words with their counts; items: hashes of words clustered
    alone, and the numbers of suffixes; item_class, transition and share: the classes.
    """

    counts: DataFrame
    tokens: int
    types: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    items: np.ndarray
    suffixes: dict[str, int]
    item_class: np.ndarray | None = None
    transition: np.ndarray | None = None
    share: np.ndarray | None = None

    def item_numbers(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """Each word's item: itself if it is clustered alone, else its suffix, else the last item."""
        last = len(self.items) + len(self.suffixes)
        by_suffix = np.array([self.suffixes.get(_suffix(word), last) for word in words])
        at = _places(self.items, hashes)
        return np.where(at < 0, by_suffix, at)


def _places(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of hashes among sorted keys, -1 for those that are not there."""
    if not len(keys):
        return np.full(hashes.shape, -1)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, at, -1)


def _count_words(batches):
    """A task's words: hash, suffix and count; written out whenever many are held."""
    held: Counter = Counter()

    def rows():
        words = list(held)
        return pd.DataFrame({"word": _hashes(words), "suffix": list(map(_suffix, words)), "count": list(held.values())})

    for batch in batches:
        for text in batch["text"]:
            held.update(words_of(text))
            if len(held) > 400_000:
                yield rows()
                held.clear()
    if held:
        yield rows()


def _exchange(stored: DataFrame, own: np.ndarray, classes: int, fixed: np.ndarray, sweeps: int) -> tuple[np.ndarray, np.ndarray]:
    """Move all items but the ``fixed`` ones between classes until the likelihood gains little; also returns the class bigrams.

    stored: rows of item numbers in the texts' order (``items``, 32-bit), each ending with an end token.
    """
    spark, width = stored.sparkSession, 2 * classes

    def bigrams(own: np.ndarray) -> np.ndarray:
        held = spark.sparkContext.broadcast(own)

        def count(batches):
            table = np.zeros(classes * classes, dtype=np.int64)
            for batch in batches:
                for raw in batch["items"]:
                    found = held.value[np.frombuffer(raw, "<i4")].astype(np.int64)
                    table += np.bincount(np.roll(found, 1) * classes + found, minlength=len(table))
            yield tables.slices(table)

        return tables.total(stored.mapInPandas(count, tables.SCHEMA), (classes, classes))

    table = bigrams(own)
    for _ in range(sweeps):
        held = spark.sparkContext.broadcast((own, fixed, table.astype(np.float64)))

        def neighbours(batches):
            """A task's counts of (item, class after it or before it), by range of items."""
            own, fixed, _ = held.value

            def rows(keys):
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                part = keys // (RANGE * width)
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                for start, end in zip(cuts, [*cuts[1:], len(keys)]):
                    yield int(part[start]), np.diff(keys[start:end] % (RANGE * width), prepend=0).astype("<i4").tobytes(), counts[start:end].astype("<i4").tobytes()

            def frame(keys):
                return pd.DataFrame(rows(keys), columns=["part", "steps", "counts"])

            keys, size = [], 0
            for batch in batches:
                for raw in batch["items"]:
                    items = np.frombuffer(raw, "<i4").astype(np.int64)
                    follow = np.roll(items, -1)
                    apart = items != follow
                    left, right = apart & ~fixed[items], apart & ~fixed[follow]
                    keys += [items[left] * width + own[follow[left]], follow[right] * width + classes + own[items[right]]]
                    size += len(keys[-1]) + len(keys[-2])
                    if size > 12_000_000:
                        yield frame(keys)
                        keys, size = [], 0
            if size:
                yield frame(keys)

        def move(found: pd.DataFrame) -> pd.DataFrame:
            own, fixed, table = held.value
            part = int(found["part"].iloc[0])
            mine = slice(part * RANGE, (part + 1) * RANGE)
            counts = np.zeros(RANGE * width)
            for steps, count in zip(found["steps"], found["counts"]):
                counts[np.cumsum(np.frombuffer(steps, "<i4"))] += np.frombuffer(count, "<i4")
            counts = counts.reshape(RANGE, width)[:len(own[mine])]
            new = likeliest_classes(counts[:, :classes], counts[:, classes:], own[mine], table)
            return pd.DataFrame({"part": [part], "classes": [np.where(fixed[mine], own[mine], new).astype("<i4").tobytes()]})

        moved = own.copy()
        counted = stored.mapInPandas(neighbours, "part int, steps binary, counts binary")
        for part, found in counted.groupBy("part").applyInPandas(move, "part int, classes binary").collect():
            moved[part * RANGE:(part + 1) * RANGE] = np.frombuffer(found, "<i4")
        after = bigrams(moved)
        gain = likelihood(after) - likelihood(table)
        if gain > 0:
            own, table = moved, after
        if gain < LEAST_GAIN * after.sum():
            break
    return own, table


def train(docs: DataFrame, classes: int = 48, alone: int = 640, suffixes: int = 383, rarest: int = 1_000_000, least: int = 10, sweeps: int = 12) -> ClassModel:
    """Learn from every text.

    Words and endings seen ``least`` times are clustered; the ``alone`` most frequent
    words and ``suffixes`` endings among them give the classes their start. Words that
    make up at least one in ``rarest`` tokens (so no more than that many) have their counts in memory.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "class-lm")
    texts = docs.select("text")
    counted = texts.mapInPandas(_count_words, "word long, suffix string, count long")
    counted.groupBy("word", "suffix").agg(F.sum("count").alias("count")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    tokens, types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("count") * rarest >= tokens).select("word", "count").toPandas().sort_values("word")

    top = counts.orderBy(F.desc("count"), "word").limit(alone).select("word").toPandas()["word"].to_numpy(np.int64)
    first = spark.createDataFrame([(int(word), at) for at, word in enumerate(top)], "word long, top int")
    ranked = counts.join(F.broadcast(first), "word", "left")
    clustered = F.col("top").isNotNull() | (F.col("count") >= least)
    rare = F.when(~clustered, F.col("count"))
    endings = ranked.where("top IS NULL").groupBy("suffix").agg(F.sum("count").alias("all"), F.coalesce(F.sum(rare), F.lit(0)).alias("count"), F.count(rare).alias("types"))
    others = endings.where(F.col("all") < least).agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    endings = endings.where(F.col("all") >= least).orderBy(F.desc("all"), "suffix").toPandas()
    # Where each item starts: as itself, with its ending, or with all that is left.
    rest = len(top) + min(suffixes, len(endings))
    starts = spark.createDataFrame([(s, len(top) + at) for at, s in enumerate(endings["suffix"][:suffixes])], "suffix string, ending int")
    items = ranked.where(clustered).join(F.broadcast(starts), "suffix", "left").select(
        "word", "count", F.coalesce("top", "ending", F.lit(rest)).alias("start")).toPandas().sort_values("word")
    start = np.concatenate([items["start"], np.minimum(len(top) + np.arange(len(endings)), rest), [rest]]).astype(np.int64)
    model = ClassModel(
        counts.select("word", "count"), tokens, types, frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64),
        items["word"].to_numpy(np.int64), {s: len(items) + i for i, s in enumerate(endings["suffix"])})
    lean = spark.sparkContext.broadcast((ClassModel(None, tokens, types, model.frequent[:0], model.frequent_counts[:0], model.items, model.suffixes), start))

    def number(batches):
        """The texts as item numbers, many texts to a row."""
        def encode(words):
            return lean.value[0].item_numbers(words, _hashes(words)).astype(np.int32), np.arange(1, len(words) + 1)

        cache, held, size = WordCache(encode), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(cache.tokens(words_of(text))[0].astype("<i4"))
                size += len(held[-1])
                if size > 1_000_000:
                    yield pd.DataFrame({"items": [np.concatenate(held).tobytes()]})
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"items": [np.concatenate(held).tobytes()]})

    texts.mapInPandas(number, "items binary").write.option("compression", "zstd").parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items")

    def bigrams(batches):
        """A task's bigrams of starting items."""
        start, table = lean.value[1], np.zeros((rest + 1) ** 2, dtype=np.int64)
        for batch in batches:
            for raw in batch["items"]:
                found = start[np.frombuffer(raw, "<i4")]
                table += np.bincount(np.roll(found, 1) * (rest + 1) + found, minlength=len(table))
        yield tables.slices(table)

    classes = min(classes, rest + 1)
    follows = tables.total(stored.mapInPandas(bigrams, tables.SCHEMA), (rest + 1, rest + 1))
    fixed = np.concatenate([items["start"] < len(top), np.zeros(len(endings) + 1, dtype=bool)]).astype(bool)
    own, pairs = _exchange(stored, exchange_clusters(follows, classes)[start], classes, fixed, sweeps)
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    transition = (pairs + 5 * overall) / (pairs.sum(axis=1, keepdims=True) + 5)
    seen = np.concatenate([items["count"], endings["count"], [others[0]]]).astype(float)
    kinds = np.concatenate([np.ones(len(items)), endings["types"], [others[1]]]).astype(float)
    model.item_class, model.transition = own, np.log10(transition)
    model.share = np.log10(np.bincount(own, seen, classes) + 0.5 * (np.bincount(own, kinds, classes) + 1))
    return model


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, log_counts (sum of log10(count + 0.5)) and score (log10 probability)."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "class-lm-scores")
    counts, model = model.counts, spark.sparkContext.broadcast(ClassModel(**{**vars(model), "counts": None}))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        m = model.value
        logs = np.log10(m.frequent_counts + 0.5)

        def encode(words):
            """Hash in two halves, class, and place among the frequent words (-1: looked up later) of each word."""
            hashes = _hashes(words)
            halves = hashes.view(np.int32).reshape(-1, 2).T
            place = _places(m.frequent, hashes)
            return np.stack([*halves, m.item_class[m.item_numbers(words, hashes)], place]), np.arange(1, len(words) + 1)

        cache = WordCache(encode, rows=4)
        for batch in batches:
            out = []
            for text in batch["text"]:
                low, high, classes, place = cache.tokens(words_of(text))
                rare = np.flatnonzero(place < 0)
                hashes = np.stack([low[rare], high[rare]], axis=1).ravel().view(np.int64)
                path = m.transition[np.roll(classes, 1), classes].sum() - m.share[classes].sum()
                out.append((len(classes), logs[place[place >= 0]].sum(), path, hashes))
            made = pd.DataFrame(out, columns=["n_tokens", "log_counts", "path", "rare"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), made], axis=1)

    scored = docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {id_type}, n_tokens long, log_counts double, path double, rare array<long>")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    scored = spark.read.parquet(f"{folder}/texts")
    # Each rare word makes up less than a fixed share of all tokens, so no key of this join is hot.
    found = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = found.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 0.5)).alias("found_logs"))
    unseen = F.size("rare") - F.coalesce("found", F.lit(0))
    logs = F.col("log_counts") + F.coalesce("found_logs", F.lit(0.0)) + unseen * F.log10(F.lit(0.5))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - unseen).alias("n_known"), logs.alias("log_counts"), (logs + F.col("path")).alias("score"))
