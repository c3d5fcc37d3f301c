"""Vectors as whole numbers of small steps, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 256
# Components are taken as at most this many steps from zero, which keeps sums of squares within 64 bits.
LIMIT = 1 << 24


def usable_vectors(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds only finite numbers."""
    return embeddings.filter(F.col(vector).isNotNull()).filter(F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))


def whole_steps(column: pa.Array, width: int) -> np.ndarray:
    """One row of floor(256 * x) per vector; all vectors have `width` components."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    return np.clip(np.floor(x * STEPS), -LIMIT, LIMIT).astype(np.int64)


def by_width(column: pa.Array) -> list[tuple[int, np.ndarray]]:
    """(width, row numbers) for every length of vector in a batch."""
    widths = column.value_lengths().to_numpy(zero_copy_only=False)
    return [(int(w), np.flatnonzero(widths == w)) for w in np.unique(widths)]
