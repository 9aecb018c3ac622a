"""Vectors as whole numbers, and as arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole components are held within this distance from 0, so that sums of products stay exact as doubles.
LIMIT = 1 << 20


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``embeddings`` with a column ``vector``: each component x of ``embedding`` as floor(256 * x).

    Rows whose vector is null, or holds a null, infinite or NaN component, are left out.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is above infinity here
    whole = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * 256))).cast("int")
    kept = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return kept.withColumn("vector", F.transform("embedding", whole))


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``; shorter ones are filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * np.int32(width), pa.array(rows.ravel()))
