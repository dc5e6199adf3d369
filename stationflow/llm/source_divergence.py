"""How far the word use of sources differs, per language.

Each group (language, source) gives every kept term of its language a smoothed
share p = 1 + floor(SCALE * (count + 2) / (N + 2 V)). Two groups differ by the sum
of floor((p - q)^2 / (p + q)) over all kept terms, a whole number.

The sums are built row by row, as in Gustavson's sparse matrix product: a group
looks up each of its terms in the term-major index and adds the term's part for
every peer that uses it to one dense accumulator, so no pair of postings is ever
written out. Terms that only one of the two uses, or neither, still have the share of
a count of zero; these baselines are put right from the group's own terms and the
numbers of terms. The index is cut into blocks of terms, each a task of its own, so a
group of any size is spread over all of them.

Defined results: null text, language and source count as ''; repeated rows count each
time; a group without terms still has its row for every peer; a language without
kept terms gives only differences of 0; further columns are ignored; an empty table
gives an empty result. Groups of one language are compared with each other, so the
result, and no more than the memory of one accumulator a task, grows with their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import fresh_dir

SCALE_STEPS = 3  # three steps of a thousand make the scale of shares, 1,000,000,000
POSTINGS_PER_BLOCK = 250_000
TERMS_IN_MEMORY = 500_000
#: Maps A-Z to a-z and every other ASCII byte but a-z to a blank; other bytes belong to terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences), n_docs (documents with the term)."""

    def rows(counts, holders):
        for (lang, source), terms in counts.items():
            held = holders[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": pa.array(list(terms), pa.binary()),
                "n": pa.array(terms.values(), pa.int64()), "n_docs": pa.array([held[t] for t in terms], pa.int64())})

    def count(batches):
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
                terms = text.translate(FOLD).split()
                group = counts[lang, source]
                held -= len(group)
                group.update(terms)
                held += len(group)
                holders[lang, source].update(set(terms))
                if held > TERMS_IN_MEMORY:
                    yield from rows(counts, holders)
                    counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, holders)

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(count, "lang string, source string, term binary, n long, n_docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (n + 2) / total) by long division, so that no product leaves 64 bits."""
    rest = n + 2
    out = rest // total
    for _ in range(SCALE_STEPS):
        rest = rest % total * 1000
        out = out * 1000 + rest // total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_block(index: pa.Table, groups: pa.Table, top: int):
    """Parts of the sums for each two groups (item: the later one), and each group's ``top`` most overused terms.

    ``index`` holds a block's terms with their postings, ``groups`` all groups of the language.
    """
    lang = groups["lang"][0].as_py()
    groups = groups.sort_by("source")
    names, size = groups["source"].combine_chunks(), len(groups)
    totals = np.maximum(groups["total"].to_numpy(), 1)
    zero = share(np.zeros(size, dtype=np.int64), totals)

    index = index.sort_by("term")
    postings = index["postings"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(postings).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    flat = postings.flatten()
    peer = pc.index_in(flat.field("source"), names).to_numpy(zero_copy_only=False).astype(np.int64)
    term = np.repeat(np.arange(len(index)), ends - starts)
    p = share(flat.field("n").to_numpy(zero_copy_only=False), totals[peer]) if len(peer) else peer
    overall = share(index["n"].to_numpy(), int(groups["lang_total"][0].as_py() or 1))

    by_group = np.argsort(peer, kind="stable")
    cuts = np.searchsorted(peer[by_group], np.arange(size + 1))
    for group in range(size):
        mine = by_group[cuts[group]:cuts[group + 1]]
        sums = np.zeros(size, dtype=np.int64)
        # The group's own terms against the zero count of every peer.
        shares, times = np.unique(p[mine], return_counts=True)
        for at in range(0, len(shares), 1024):
            sums += (difference(shares[at:at + 1024, None], zero) * times[at:at + 1024, None]).sum(axis=0)
        # Scatter each term's postings, in slices of bounded size; the terms that both use replace their baselines.
        widths = np.cumsum(ends[term[mine]] - starts[term[mine]])
        for part in np.split(mine, np.unique(np.searchsorted(widths, np.arange(1 << 20, widths[-1], 1 << 20)))) if len(mine) else []:
            lengths = ends[term[part]] - starts[term[part]]
            each = np.arange(lengths.sum()) + np.repeat(starts[term[part]] - np.cumsum(lengths) + lengths, lengths)
            own, other, to = np.repeat(p[part], lengths), p[each], peer[each]
            later = to > group
            own, other, to = own[later], other[later], to[later]
            both = difference(own, other) - difference(own, zero[to]) - difference(zero[group], other) + difference(zero[group], zero[to])
            np.add.at(sums, to, both)
        others = np.delete(np.arange(size), group)
        low, high = np.minimum(others, group), np.maximum(others, group)
        yield _rows(lang, names.take(pa.array(low)), "pair", names.take(pa.array(high)).cast(pa.binary()), sums[others])

        more = mine[p[mine] > overall[term[mine]]]
        excess = difference(p[more], overall[term[more]])
        best = np.lexsort([term[more], -excess])[:top]
        yield _rows(lang, pa.repeat(names[group], len(best)), "term", index["term"].combine_chunks().take(pa.array(term[more][best])), excess[best])


def _rows(lang, source, part, item, value) -> pa.Table:
    return pa.table({"lang": pa.repeat(lang, len(item)), "source": source, "part": pa.repeat(part, len(item)), "item": item,
                     "value": pa.array(value, pa.int64())})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value, rank: under ``pair`` every other source of the language with the difference,
    under ``term`` the terms that a source uses more than its language does, up to rank ``top``."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "source-divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    # The term-major index: a term's postings are at most one per source.
    count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("postings"),
    ).where(F.col("n_docs") >= least_docs).drop("n_docs").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    langs = index.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n").alias("lang_n"))
    used = index.select("lang", F.explode("postings").alias("p")).groupBy("lang", "p.source").agg(
        F.sum("p.n").alias("n"), F.count("*").alias("n_used"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("n_used", F.lit(0)).alias("n_used"),
        (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("n_terms", F.lit(0))).alias("total"),
        (F.coalesce("lang_n", F.lit(0)) + 2 * F.coalesce("n_terms", F.lit(0))).alias("lang_total"))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    blocks = 1 + (groups.agg(F.sum("n_used")).first()[0] or 0) // POSTINGS_PER_BLOCK
    split_index = index.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    every_block = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def compare(index: pa.Table, groups: pa.Table) -> pa.Table:
        return pa.concat_tables(compare_block(index, groups, top))

    split_index.groupBy("lang", "block").cogroup(every_block.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, part string, item binary, value long").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found").withColumn("item", F.col("item").cast("string"))

    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(_with_unused(sums, groups), top, found.where("part = 'term'"))


def _with_unused(sums: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the terms that neither of two groups uses, and turns each pair into a row for both."""
    size = groups.select("lang", "source", "n_terms", "n_used", "total")
    other = groups.select("lang", F.col("source").alias("item"), F.col("n_used").alias("other_used"), F.col("total").alias("other_total"))

    def zero(total: str):
        return F.when(F.col("n_terms") > 0, F.expr(f"1 + 2000000000 div greatest({total}, 1)")).otherwise(1)

    p, q = zero("total"), zero("other_total")
    unused = F.col("n_terms") - F.col("n_used") - F.col("other_used")
    each = F.expr("(p - q) * (p - q) div (p + q)")
    pairs = sums.join(size, ["lang", "source"]).join(other, ["lang", "item"]).withColumns({"p": p, "q": q}).withColumn("value", F.col("value") + unused * each)
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return pairs.select("lang", "value", F.explode(sides).alias("side")).select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value")


def _ranked(pairs: DataFrame, top: int, terms: DataFrame) -> DataFrame:
    rows = pairs.unionByName(terms)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
