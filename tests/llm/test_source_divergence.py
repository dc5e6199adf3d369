import random
import re
from collections import Counter, defaultdict

from stationflow.llm import source_divergence as divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    """Every group with every other over every term, in whole numbers of any size."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))

    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept} for s, c in groups.items()}

        def gap(a, b, t):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for s in groups.keys() - {None}:
            pairs = [(-sum(gap(s, o, t) for t in kept), o.encode()) for o in groups.keys() - {None, s}]
            terms = [(-gap(s, None, t), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_equals_comparing_every_term(spark, monkeypatch):
    monkeypatch.setattr(divergence, "POSTINGS_PER_BLOCK", 20)
    rng = random.Random(3)
    words = ["Apple", "pear", "été", "x", "日本", "fig's", "a1b", "plum", "ÉTÉ", "nut"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None, "日"]),
             " ".join(rng.choices(words, range(1, 11), k=rng.choice([0, 3, 40])))) for _ in range(150)]
    rows += [("fr", "only", "apple"), ("fr", "none", None), ("en", "silent", "123 !"), ("it", "alone", "apple " * 5000)] + rows[:5]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, term int").repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(docs, least_docs=4, top=3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 4, 3)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
