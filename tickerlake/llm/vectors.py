"""Vectors of a table column as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whole_numbers(vectors: pa.ListArray, scale: int, width: int = 0) -> np.ndarray:
    """A row of ``floor(scale * entry)`` for each vector, as 64-bit integers.

    Vectors shorter than ``width`` or the longest one count as ending in zeros.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) >= 2**52:
        raise ValueError(f"a vector has an entry too large to count in steps of 1/{scale}")
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = scaled
    return out
