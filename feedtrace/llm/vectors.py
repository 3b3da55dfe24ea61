"""Helpers for vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

# Vector components per block (one side of a task's input), e.g. 8,192 vectors of 64 dimensions.
BLOCK_COMPONENTS = 2**19


def is_finite_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(forall(vector_col, lambda x: F.abs(x) < float("inf")), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padded to ``n_dims`` columns."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
