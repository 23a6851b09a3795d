"""What the vector operators share: which vectors count, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for non-empty vectors without null, NaN or infinite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as one matrix of doubles or longs."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = whole.flatten().to_numpy(zero_copy_only=False)
    if values.dtype.kind == "f":
        values = values.astype(np.float64)
    return values.reshape(len(whole), -1)
