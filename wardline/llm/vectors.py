"""Vector columns: which rows can be measured, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``whole_numbers`` multiplies components by this before it cuts them to integers.
SCALE = 256
#: Components up to this size keep squared distances and percentages of scores within 64 bits.
LARGEST = 2.0 ** 16


def measurable(column: str, largest: float = float("inf")) -> Column:
    """Whether a vector is there and every component is a number below ``largest`` in size."""
    fits = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < F.lit(largest)))
    return F.coalesce(fits, F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Rows of doubles; shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as integers, ``floor(SCALE * x)``."""
    return np.floor(vectors * SCALE).astype(np.int64)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(rows).ravel())
