"""Convert numeric array columns to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# NaN sorts above infinity in Spark, so one comparison rules out both.
FINITE_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None, padding: int = 0
) -> np.ndarray:
    """Return a matrix with one row per vector, padded to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    width = lengths.max(initial=0) if width is None else width
    matrix = np.full((len(lengths), width), padding, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
