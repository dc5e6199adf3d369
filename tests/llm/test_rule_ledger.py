import re

from stationflow.llm import rule_ledger as rl

PROSE = " ".join(f"word{i} of{i * 7}" for i in range(60))
TEXTS = [None, "", "  \n ", "one", PROSE, PROSE.upper(), " ".join(w + "###" for w in PROSE.split()), "a b c " * 40, "a b c\n" * 30 + PROSE,
         "a b c d a b c", "a a a a", "x\ny \nx\n\n\n x\nx\r\n", "é　é é\x85é \x1cz", PROSE + " " + "w" * 200, "b " * 30_000, PROSE]


def plain(text):
    """The same measurements by their definitions, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(covered),
    }


def test_measurements_follow_their_definitions():
    for text in TEXTS:
        got = dict(zip(rl.MEASURES, rl.measure(text)))
        want = plain(text)
        assert {k: got[k] for k in want} == want, (text or "")[:30]


def test_policies_and_ablations(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, failed int")
    ledger = rl.rule_ledger(df).cache()
    rows = {r.doc_id: r for r in rl.apply_policy(ledger, rl.STRICT).collect()}
    assert {i for i, r in rows.items() if r.kept} == {TEXTS.index(PROSE), 8, 13, 15}
    assert rows[0].failed == rl.bits(["few_words"])
    assert rows[5].failed == rl.bits(["capitals"]) and rows[6].failed & rl.bits(["symbols"])
    base = {r.doc_id: r.kept for r in rl.apply_policy(ledger, rl.Policy("base", rl.BASE)).collect()}
    assert base[5] and not base[7]
    found = {r.rule: r for r in rl.ablations(ledger, rl.STRICT).collect()}
    for rule in rl.RULES:
        others = rl.bits(set(rl.RULES) - {rule})
        assert found[rule].kept_without == sum(not r.failed & others for r in rows.values())
        assert found[rule].fail == sum(bool(r.failed & rl.bits([rule])) for r in rows.values())
    assert rl.rule_ledger(df.limit(0)).count() == 0
