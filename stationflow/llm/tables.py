"""Adding up count tables of fixed size that tasks fill with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = "slice int, counts binary"
SLICE = 1 << 14


def slices(table: np.ndarray) -> pd.DataFrame:
    """A task's table as rows to hand to ``total``."""
    flat = table.astype("<i8").ravel()
    parts = [flat[at:at + SLICE].tobytes() for at in range(0, len(flat), SLICE)]
    return pd.DataFrame({"slice": range(len(parts)), "counts": parts})


def total(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of all tasks' tables; zeros if there was none."""

    def add(same: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.frombuffer(counts, dtype="<i8") for counts in same["counts"])
        return pd.DataFrame({"slice": same["slice"][:1], "counts": [summed.tobytes()]})

    rows = parts.groupBy("slice").applyInPandas(add, SCHEMA).toPandas().sort_values("slice")
    flat = np.frombuffer(b"".join(map(bytes, rows["counts"])), dtype="<i8")
    return (flat if len(flat) else np.zeros(int(np.prod(shape)), dtype=np.int64)).reshape(shape)
