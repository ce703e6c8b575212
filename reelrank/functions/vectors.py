"""Vector column expressions, and conversions between Arrow and NumPy for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    lit,
    zip_with,
)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two array columns in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def segmented_dot(left: Column, right: Column, segments: Sequence[slice]) -> Column:
    """Compute a dot product per contiguous segment of two long, non-null vectors, using a vectorised UDF."""
    starts = [segment.start for segment in segments]

    def dot_batch(a: pa.Array, b: pa.Array) -> pa.Array:
        return from_matrix(
            np.add.reduceat(
                np.multiply(to_matrix(a), to_matrix(b), dtype=np.float64),
                starts,
                axis=1,
            )
        )

    return arrow_udf(dot_batch, "array<double>")(left, right)


def is_nonzero(vector: Column) -> Column:
    """Check whether a vector has at least one non-zero element."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to a binary value, which Spark copies in bulk rather than element by element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_bytes(vectors: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise a non-empty column produced by :func:`to_bytes` into a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    rows = vectors.cast(pa.binary(size := len(vectors[0].as_py())))
    return np.frombuffer(
        rows.buffers()[1].slice(rows.offset * size, len(rows) * size), dtype
    ).reshape(len(rows), -1)
