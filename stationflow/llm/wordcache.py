"""Encoding texts word by word with a cache.

Texts repeat their words, so each distinct word is encoded once and later
occurrences are copied. The cache is emptied when it holds ``limit`` words.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np


class _Slots(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        slot = self[word] = len(self)
        return slot


class WordCache:
    """``encode`` turns a list of new words into the tokens of all of them, as an array of
    ``rows`` rows (ids alone, or ids with further values), and where each word's tokens end in it."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], rows: int = 1, limit: int = 600_000):
        self.encode, self.rows, self.limit = encode, rows, limit
        self.clear()

    def clear(self) -> None:
        self.slots = _Slots()
        self.values = np.empty((self.rows, 1 << 16), dtype=np.int32)
        self.borders = np.zeros(1 << 16, dtype=np.int64)

    def _add(self, words: list[str], known: int) -> None:
        tokens, ends = self.encode(words)
        used, count = int(self.borders[known]), known + len(words)
        end = used + tokens.shape[-1]
        if end > self.values.shape[1]:
            self.values = np.concatenate([self.values, np.empty((self.rows, max(end, self.values.shape[1])), np.int32)], axis=1)
        if count >= len(self.borders):
            self.borders = np.concatenate([self.borders, np.zeros(count + 1, dtype=np.int64)])
        self.values[:, used:end] = tokens
        self.borders[known + 1:count + 1] = used + ends

    def tokens(self, words: list[str]) -> np.ndarray:
        """The tokens of all words in order, as an array of ``rows`` rows."""
        if len(self.slots) > self.limit:
            self.clear()
        known = len(self.slots)
        at = np.fromiter(map(self.slots.__getitem__, words), dtype=np.int64, count=len(words))
        if len(self.slots) > known:
            self._add(list(itertools.islice(reversed(self.slots), len(self.slots) - known))[::-1], known)
        starts = self.borders[at]
        sizes = self.borders[at + 1] - starts
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return np.empty((self.rows, 0), dtype=np.int32)
        return self.values[:, np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]
