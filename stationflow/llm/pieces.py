"""SentencePiece encoding with every piece traced to its original bytes, and decoding.

A text is normalised first: at each point the longest entry of the model's
compiled character map is replaced, and the source position of every byte
written is kept. The model then cuts the normalised text into pieces, and the
kept positions turn piece borders into byte spans of the original.

Defined results: a null text counts as empty and gives just the end token; the
spans are in order and cover the text, except for bytes that normalisation
removes; further columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.wordcache import WordCache

SPACE = "▁"
ROWS_AT_ONCE = 256
#: Appended to a model, these fields turn its own normalisation off.
NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def _fields(message: bytes):
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at:at + size]
            at += size


class Normaliser:
    """A model's normalisation: character map, leading space, removal of extra spaces."""

    def __init__(self, character_map: bytes = b"", leading_space: bool = True, single_spaces: bool = True):
        self.leading_space, self.single_spaces = leading_space, single_spaces
        size = int.from_bytes(character_map[:4], "little")
        self.units = np.frombuffer(character_map[4:4 + size], dtype="<u4").tolist()
        self.replacements = character_map[4 + size:]

    @classmethod
    def of_model(cls, model: bytes) -> Normaliser:
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        return cls(spec.get(2, b""), bool(spec.get(3, 1)), bool(spec.get(4, 1)))

    def longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest map entry that starts at a byte.

        The map is a double-array trie: bits 10 and up of a unit are the offset
        of its children (times 256 if bit 9 is set), bit 8 says that an entry
        ends there, and the low byte is the unit's own label.
        """
        found, node = None, 0

        def children(unit):
            return (unit >> 10) << ((unit & 512) >> 6)

        node = children(self.units[0])
        for end in range(at, len(raw)):
            node ^= raw[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != raw[end]:
                break
            unit = self.units[node]
            node ^= children(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text; for each of its bytes, and its end, the original byte."""
        raw = text.encode()
        if not raw:
            return "", np.zeros(1, dtype=np.int32)
        if not self.units and not self.single_spaces:
            widths = np.where(np.frombuffer(raw, dtype=np.uint8) == 32, 3, 1)
            source = np.repeat(np.arange(len(raw), dtype=np.int32), widths)
            lead = 3 * self.leading_space
            return SPACE * self.leading_space + text.replace(" ", SPACE), np.concatenate([np.zeros(lead, np.int32), source, [len(raw)]])
        return self._mapped(raw)

    def _mapped(self, raw: bytes) -> tuple[str, np.ndarray]:
        out, source, at = [], [], 0
        after_space = self.single_spaces
        while at < len(raw):
            width = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
            size, new = (self.units and self.longest(raw, at)) or (width, raw[at:at + width])
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if self.leading_space and not out:
                    out.append(SPACE.encode())
                    source += [at] * 3
                after_space = self.single_spaces and new.endswith(b" ")
                new = new.replace(b" ", SPACE.encode())
                out.append(new)
                source += [at] * len(new)
            at += size
        done = b"".join(out)
        while self.single_spaces and done.endswith(SPACE.encode()):
            done, at = done[:-3], source[-3]
            del source[-3:]
        return done.decode(), np.array([*source, at], dtype=np.int32)


class PieceEncoder:
    def __init__(self, model_file: str):
        import sentencepiece

        with open(model_file, "rb") as file:
            model = file.read()
        self.normalise = Normaliser.of_model(model)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + NO_NORMALISATION)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.sizes = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)], dtype=np.int32)
        #: Whether no piece reaches from one word into the next.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.words = WordCache(self._encode, rows=2, limit=300_000)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes in bytes of the pieces of words that follow a space."""
        return self._cut([SPACE + word for word in words])

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.plain.encode(words, num_threads=1)
        ends = np.cumsum([len(i) for i in ids])
        ids = np.concatenate(ids).astype(np.int32)
        sizes = self.sizes[ids]
        if (ids == self.plain.unk_id()).any():  # an unknown piece is as long as the text it stands for
            found = [p for word in words for p in self.plain.encode(word, out_type="immutable_proto").pieces]
            sizes = np.array([len(p.surface.encode()) for p in found])
        return np.array([ids, sizes]), ends

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with the end token, and the borders of their spans in the original bytes."""
        normal, source = self.normalise(text)
        if not normal:
            ids = sizes = np.empty(0, dtype=np.int32)
        elif self.by_word and normal.startswith(SPACE) and SPACE * 2 not in normal:
            ids, sizes = self.words.tokens(normal[1:].split(SPACE))
        else:
            (ids, sizes), _ = self._cut([normal])
        borders = source[np.concatenate([[0], np.cumsum(sizes), [len(source) - 1]])]
        return np.append(ids, self.model.eos_id()), borders


@functools.lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str, read_back: bool = False) -> DataFrame:
    """Per document: doc_id, ids, and starts and ends of each piece's bytes in the original text.
    With ``read_back`` also ``decoded``, the text that the ids decode to."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "ids", "starts", "ends"] + ["decoded"] * read_back

    def run(batches):
        tool = encoder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, borders = zip(*(tool.encode(text or "") for text in part["text"].to_pylist()))
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)

                def lists(values, offsets=offsets):
                    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))

                columns = [part["doc_id"], lists(ids), lists([b[:-1] for b in borders]), lists([b[1:] for b in borders])]
                columns += [pa.array([tool.model.decode(i.tolist()) for i in ids], pa.string())] * read_back
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * read_back)


def decode(ids: Column, model_file: str) -> Column:
    """The text of an array of ids."""

    @F.pandas_udf("string")
    def run(ids: pd.Series) -> pd.Series:
        model = encoder(model_file).model
        return pd.Series([model.decode(i.tolist()) for i in ids], dtype=object)

    return run(ids)
