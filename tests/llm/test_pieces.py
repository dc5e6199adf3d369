import os
import struct

import pytest
from pyspark.sql import functions as F

from stationflow.llm import pieces

TEXTS = ["", None, " ", "   ", "a", " lead", "trail ", "two  spaces   three", "line\nbreak\r\n\ttab", "é ñ 日本語 \U0001f600 ﷽ x",
         "▁real ▁▁ marks", "\x00 \x01null", "<s> </s> <unk> <0x41>", "word " * 6000, "same", "same", "x" * 5000, " nbsp　"]


@pytest.fixture(scope="module")
def model_file(tokenizers):
    return os.path.join(tokenizers, "piece_bpe_32k.model")


def test_equals_the_library_and_spans_cover_the_text(model_file):
    tool = pieces.encoder(model_file)
    for text in TEXTS:
        text = text or ""
        ids, borders = tool.encode(text)
        assert ids.tolist() == tool.model.encode(text, add_eos=True), text[:40]
        assert borders[0] == 0 and borders[-1] == borders[-2] == len(text.encode()) and (borders[1:] >= borders[:-1]).all()
        raw = text.encode()
        for i, start, end in zip(ids.tolist()[1:-1], borders[1:], borders[2:]):
            if not tool.model.is_byte(i):
                assert raw[start:end].decode().replace(" ", "▁") == tool.model.id_to_piece(i)


def compiled_map(entries: dict[bytes, bytes]) -> bytes:
    """A small character map, laid out child by child at free places."""
    blob, at = b"", {}
    for key, new in entries.items():
        at[key] = len(blob)
        blob += new + b"\0"
    units, free = {0: 0}, 1

    def place(prefix, node):
        nonlocal free
        labels = sorted({k[len(prefix)] for k in entries if k.startswith(prefix) and len(k) > len(prefix)})
        leaf = prefix in entries
        base, free = free * 256, free + 1
        units[node] = units[node] | (node ^ base) << 10 | leaf << 8
        if leaf:
            units[base] = at[prefix] | 1 << 31
        for label in labels:
            units[base ^ label] = label
        for label in labels:
            place(prefix + bytes([label]), base ^ label)

    place(b"", 0)
    size = (free + 1) * 256
    return struct.pack("<I", 4 * size) + struct.pack(f"<{size}I", *(units.get(i, 0) for i in range(size))) + blob


def test_longest_entry_wins_and_keeps_its_source():
    rules = compiled_map({"ﬁ".encode(): b"fi", b"ab": b"X", b"abc": b"long", "　".encode(): b" ", b"\x07": b""})
    normal, source = pieces.Normaliser(rules, leading_space=True, single_spaces=True)(" 　ﬁ abcab\x07　 a ")
    assert normal == "▁fi▁longX▁a"
    raw = " 　ﬁ abcab\x07　 a ".encode()
    first = {b: raw.index(b) for b in ("ﬁ".encode(), b"abc", b"abc" + b"ab")}
    written = normal.encode()
    assert source[written.index(b"f")] == source[written.index(b"i")] == first["ﬁ".encode()]
    assert source[written.index(b"long")] == first[b"abc"] and source[written.index(b"X")] == first[b"abc"] + 3
    assert source[-1] == len(raw) - 1


def test_documents_round_trip(spark, model_file):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = pieces.encode_documents(df, model_file, read_back=True).withColumn("back", pieces.decode(F.col("ids"), model_file)).collect()
    model = pieces.encoder(model_file).model
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == model.encode(TEXTS[r.doc_id] or "", add_eos=True)
        assert r.back == r.decoded == model.decode(r.ids) and len(r.starts) == len(r.ends) == len(r.ids)
    assert pieces.encode_documents(df.limit(0), model_file).count() == 0
