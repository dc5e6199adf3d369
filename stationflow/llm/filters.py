"""A membership filter of bounded size, to tell rows worth shuffling from the rest.

It never misses a member. When more values go in than it was sized for, it lets
more others through, so callers must be right for any row that passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBES = 4


def _slots(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Filter positions of each 64-bit hash; bits is a power of two."""
    first = values.view(np.uint64)
    step = first >> np.uint64(33) | np.uint64(1)
    return [((first + np.uint64(i) * step) & np.uint64(bits - 1)).astype(np.int64) for i in range(PROBES)]


class MembershipFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        hit = np.ones(len(values), dtype=bool)
        for slots in _slots(values, len(self.words) << 6):
            hit &= (self.words[slots >> 6] >> (slots & 63) & 1).astype(bool)
        return hit


def membership_filter(hashes: DataFrame, max_bits: int = 27) -> MembershipFilter:
    """The filter of a table's one column of 64-bit hashes, at most two to the power of max_bits bits."""
    name = hashes.columns[0]
    bits = 1 << min(max_bits, max(10, (hashes.count() * 16).bit_length()))

    def positions(batches):
        for batch in batches:
            slots = np.unique(np.concatenate(_slots(batch[name].to_numpy(), bits)))
            yield pd.DataFrame({"word": slots >> 6, "bit": np.left_shift(np.int64(1), slots & 63)})

    # As Arrow columns: millions of row objects would take many times the filter's size.
    set_bits = hashes.mapInPandas(positions, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(bits >> 6, dtype=np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return MembershipFilter(words)
