"""The secret forest on made-up findings: random keys against checksums and placeholders."""

import random
import string

import numpy as np
import pytest

from stationflow.llm import secret_forest as sf

SCHEMA = "doc_id long, path string, text string, label int, start int"


def texts(count):
    rng = random.Random(4)
    for i in range(count):
        key = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        digest = "".join(rng.choices("0123456789abcdef", k=40))
        line, path, label = rng.choice([
            (f'api_key = "{key}"', "config/live.env", 1), (f'token = "{digest}"', "src/app.py", 1),
            (f"see commit {digest}", "notes.md", 0), ('secret = "replace_with_your_secret"', "docs/guide.md", 0), (f'token = "{key}"', "tests/data.json", 0)])
        yield i, path, f"please replace this with your own words and numbers 12345 {'secret value ' * 5}\n{line}", label, 0


def test_held_out_findings(spark):
    docs = spark.createDataFrame(list(texts(900)), SCHEMA).repartition(4)
    found = sf.find_candidates(docs, *sf.learn_text(docs)).cache()
    assert found.count() == 900 and "text" not in found.columns
    rows = sf.score_findings(found, sf.train_forest(found.where("doc_id < 600"), 300, 20)).where("doc_id >= 600").collect()
    assert np.mean([r.is_secret == bool(r.label) for r in rows]) > 0.95
    with pytest.raises(ValueError):
        sf.train_forest(found.where("label = 1"))


def test_places_and_odd_texts(spark):
    data = [(None, None, None, 0, 0), (2, "a", "", 0, 0), (3, None, "é key=abcdefghij0123456789 1234567890123456 averyveryverylongword", 0, 0), (4, "b", "z9" * 50_000, 0, 0)]
    docs = spark.createDataFrame(data, SCHEMA)
    rows = {r.doc_id: r for r in sf.find_candidates(docs, *sf.learn_text(docs)).collect()}
    assert set(rows) == {3, 4}
    assert data[2][2][rows[3].start:rows[3].start + rows[3].length] == "abcdefghij0123456789"
    assert rows[4].length == 100_000
    none = sf.find_candidates(docs.limit(0), *sf.learn_text(docs.limit(0)))
    scored = sf.score_findings(none, sf.train_forest(none))
    assert scored.count() == 0 and {"score", "is_secret"} <= set(scored.columns)
