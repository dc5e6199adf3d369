"""The whole pipeline on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_byte_cnn import salad

SCHEMA = "doc_id long, text string, lang string, n_chars int"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    clean = {i: salad(rng, 150) for i in range(240)}
    junk = {i: salad(rng, 150).upper().replace(" ", "!! ") for i in range(240, 360)}
    near = {400 + i: clean[i].replace(clean[i].split()[40], "changed", 1) for i in range(10)}
    longer = {450 + i: clean[40 + i] + " " + salad(rng, 25) for i in range(10)}  # shares 146 of 171 shingles
    exact = {500 + i: clean[i + 20] for i in range(10)}
    private = {600: salad(rng, 150) + " Call +1 (672) 555-0196."}
    docs = {**clean, **junk, **near, **longer, **exact, **private}
    rows = [(i, t, "en", len(t)) for i, t in docs.items()] + [(700, None, None, None), (701, "", "en", 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 240)) for i in range(360)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    table, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, table, str(tmp_path))
        assert at == 4 or out.dtypes == table.dtypes
        out.write.parquet(f"{tmp_path}/{at}")
        table = spark.read.parquet(f"{tmp_path}/{at}")
        left[name] = {r.doc_id: r for r in table.collect()}
    assert len(set(junk) & set(left["quality classifier"])) <= 3
    assert len(set(docs) - set(junk) - set(left["quality classifier"])) <= 3
    kept = left["exact dedup"]
    assert not set(range(20, 30)) & set(kept) and set(exact) <= set(kept)
    assert not (set(near) | set(longer)) & set(left["near duplicates"])
    final = left["personal data"]
    assert "555-0196" not in final[600].text and "Call +1 (" in final[600].text and final[600].n_chars == len(final[600].text)
    assert all(final[i].text == docs[i] for i in final if i < 600)
    assert set(left["packing"]) == set(final)


@pytest.mark.parametrize("stage, kept", [(corpus_pipeline.drop_exact_copies, 2), (corpus_pipeline.drop_near_copies, 1)])
def test_copies_go_by_row_where_ids_repeat_or_are_null(spark, tmp_path, stage, kept):
    a, b, c, d = (salad(random.Random(i), 60) for i in range(4))
    rows = [(1, a), (2, a), (1, b), (2, b + " more"), (3, c), (3, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((r.text, r.doc_id) for r in stage(spark, docs, str(tmp_path)).collect() if r.text != b + " more" and r.doc_id)
    assert left == sorted([(a, kept), (b, 1), (c, 3)])
    assert stage(spark, docs.where("doc_id IS NULL"), str(tmp_path)).count() == 1


def test_an_empty_table_goes_through_every_stage(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
