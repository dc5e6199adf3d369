import re

from stationflow.llm import license_scan as scan

WORDS = re.compile(scan.WORD)
TEXTS = [
    None, "", "   \n ", "plain words and nothing else", "Released under the MIT License.", "mit license mit LICENSE, Mit\nlicense",
    "MIT-License and the GNU General\tPublic License!", "summit license, mit licenses", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.",
    "a b c Licensed under the Apache License, Version 2.0. Then more text; under the BSD license", "licensed under CC BY-NC-SA 3.0, same",
    "word " * 30000 + "general public license", "Released under the MIT License.", "İ Kelvin K mit license", "license", "general public",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software",
    "Permission is hereby granted, free of charge, to any person obtaining copies of this software",
]


def words_of(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text))


def expected(text):
    """Each block against each notice, and each place against each phrase."""
    words, places, base = words_of(text or ""), [], set()
    for phrase, label in scan.PHRASES.items():
        parts = phrase.split()
        here = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += here
        base |= {label} if here else set()
    notices = [(label, set(words_of(notice))) for label, notice in scan.NOTICES]
    labels, score = set(base), 0.0
    for block in re.split(scan.BETWEEN_BLOCKS, text or ""):
        found = [(label, notice) for label, notice in notices if len(notice & set(words_of(block))) >= scan.THRESHOLD * len(notice)]
        for label, notice in found:
            if not any(notice < other for _, other in found):
                labels.add(label)
                score = max(score, len(notice & set(words_of(block))) / len(notice))
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(base), sorted(labels), score


def test_equals_comparing_everything(spark):
    docs = spark.createDataFrame([(n, text, 7) for n, text in enumerate(TEXTS)], "doc_id long, text string, words int")
    rows = {r.doc_id: tuple(r)[1:] for r in scan.scan_licenses(docs).collect()}
    assert rows == {n: expected(text) for n, text in enumerate(TEXTS)}
    assert rows[8][5] == ["cc-by-nc"] and rows[9][5] == ["cc-by"] and rows[10][5] == ["apache", "bsd"]
    assert scan.scan_licenses(docs.limit(0)).count() == 0


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "the mit license"), (1, "none"), (None, "the mit license")], "doc_id long, text string")
    assert sorted(str(r.doc_id) + str(r.n_base) for r in scan.scan_licenses(docs).collect()) == ["10", "11", "None1"]
