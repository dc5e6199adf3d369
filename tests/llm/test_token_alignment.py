import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stationflow.llm import token_alignment as alignment

TEXTS = [
    None, "", " ", "a", "The quick brown fox", " leading and trailing ", "two  spaces   three\n\n\ttabs", "é ñ 日本語 \U0001f600 ﷽ x", "▁a real mark",
    "<|endoftext|> and <s> </s> <unk> <0x41>", "x" * 3000, "tokenization misalignments " * 300, "same text", "same text", "\x00 \x01null", "1234567890" * 50,
    "Donaudampfschifffahrtsgesellschaft unbelievable counterrevolutionaries",
]


def byte_values():
    """The characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(c): b for c, b in zip(plain + list(range(256, 256 + len(others))), plain + others)}


def expected(texts, folder):
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values, docs, counts = byte_values(), [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            docs.append([])
            continue
        a_ends, b_ends = np.cumsum([len(t) for t in a_bytes]).tolist(), np.cumsum([len(t) for t in b_bytes]).tolist()
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(([i for i, e in zip(a, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
            start = end
        docs.append(groups)
        counts.update({(i, j) for g in groups for i in g[0] for j in g[1]})
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for groups in docs:
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), sum(counts[k] == best[k[0]] for k in links),
               sum(counts[k] for k in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("usual_pairs", [0, 60, 1_000_000])
def test_equals_linking_every_pair(spark, tokenizers, usual_pairs, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    docs = spark.createDataFrame([(n, text, 7) for n, text in enumerate(TEXTS)], "doc_id long, text string, pair int")
    files = os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model")
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files, usual_pairs=usual_pairs).collect()}
    assert rows == dict(enumerate(expected(TEXTS, tokenizers)))
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_cuts_are_the_common_ends():
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 10, 200):
        for _ in range(50):
            first, second = (np.unique(np.append(rng.integers(1, 3 * size + 1, size), 3 * size + 1)) for _ in range(2))
            at, other = alignment.common_cuts(first, second)
            assert first[at].tolist() == second[other].tolist() == np.intersect1d(first, second).tolist()


def test_words_align_alike_at_every_place(tokenizers, monkeypatch):
    texts = [*TEXTS, "▁", "\n two  lines \n\n  more\t", "   ", "the\u00a0end 's", "don't <s> don't", "\t\ta", "a \n", "a  a a\n a"]
    tools = alignment.TokenizerPair(*(os.path.join(tokenizers, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    together = alignment._align(texts, tools)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    assert [tuple(row) for row in zip(*(together[name] for name in names))] == [(*row[:4], row[6]) for row in expected(texts, tokenizers)]
    monkeypatch.setattr(alignment, "WORDS_BYTES", 0)  # every call forgets the words before
    for at, text in enumerate(texts):
        assert {name: column[0] for name, column in alignment._align([text], tools).items()} == {name: column[at] for name, column in together.items()}


def test_a_repeated_word_is_aligned_once(tokenizers, monkeypatch):
    tools = alignment.TokenizerPair(*(os.path.join(tokenizers, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")))
    cut, sizes = alignment.common_cuts, []
    monkeypatch.setattr(alignment, "common_cuts", lambda first, second: sizes.append(len(first)) or cut(first, second))
    once = alignment._align(["tokenization misalignments"], tools)
    many = alignment._align(["tokenization misalignments " * 500 + "misalignments"] * 2, tools)
    assert many["n_links"][0] > 500 * once["n_links"][0]
    assert sum(sizes) < 3 * once["n_a"][0]
