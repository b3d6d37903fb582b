"""Checking embedding vectors and reading them from Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True for a vector with at least one component, all of them finite numbers."""
    infinity = F.lit(float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < infinity)), F.lit(False))


def is_not_zero(vector: str) -> Column:
    return F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def unit_length(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, without overflow on the way."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
