import itertools
import os

import numpy as np
import pytest

from stationflow.llm import packing

TEXTS = ["", None, "a", " lead", "two  spaces", "three   spaces \n\n next\n line ", "tab\t x   y \x1c z　", "it's 12,000!! <|endoftext|>",
         "é ñ 日本語 \U0001f600 x", "word " * 6000, "\n\n  \n", "same text", "same text", "x" * 9000,
         "<|endoftext|>", "one <|endoftext|><|endoftext|> two  <|endoftext|>\n three <|endoftext|"]


@pytest.mark.parametrize("bits, dims", [(1, 3), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(bits, dims):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_ids_equal_the_tokenizer(tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    for text in filter(None, TEXTS):
        got = packing.token_ids(text, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
        assert got.tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_every_token_lies_in_one_sequence(spark, tokenizers):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, start long").repartition(5)
    rows = packing.pack_documents(df, ranks).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in pieces)
        want = [*packing.token_ids(text or "", ranks), 1]
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert {r.doc_tokens for r in pieces} == {len(want)}
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n == 2048 for s, n in filled.items() if s < max(filled)) and max(filled.values()) == 2048


def test_empty_table(spark, tokenizers):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(df, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).count() == 0
