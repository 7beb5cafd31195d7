"""Vectors of a fixed length, as array columns and as the matrices that Python tasks work on."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, size

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# How many rows a task widens into a matrix at once, where each row becomes a thousand values or so.
SLICE_ROWS = 1000


def get_vector_dimension(rows: DataFrame, column: str) -> int:
    """The length that all vectors of ``column`` share; 0 for an empty table."""
    first = rows.select(size(column)).first()
    return first[0] if first else 0


def dot(left: str, right: str, length: int, start: int = 0) -> Column:
    """The dot product in double precision. It is spelt out term by term, which keeps it in generated code."""
    terms = [
        f"double({left}[{i}]) * double({right}[{i}])"
        for i in range(start, start + length)
    ]
    return expr(" + ".join(terms) or "double(null)")


def vector_sum(vectors: str) -> Column:
    """Aggregate: the sum of arrays, position by position."""
    return vector_to_array(Summarizer.sum(array_to_vector(vectors)))


def project(vector: str, matrix: np.ndarray) -> Column:
    """The vector's dot products with each row of a small matrix."""

    @arrow_udf("array<double>")
    def dot_products(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors) @ matrix.T)

    return dot_products(vector)


def slices(rows: Rows) -> Iterator[Rows]:
    """Views of at most ``SLICE_ROWS`` rows each."""
    return (rows.slice(start, SLICE_ROWS) for start in range(0, len(rows), SLICE_ROWS))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix with one row each. ``dtype=None`` keeps the stored type."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.asarray(vectors.flatten(), dtype=dtype)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    rows, length = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * length, matrix.ravel()
    )


def to_sparse_vectors(
    length: int, offsets: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> pa.StructArray:
    """The rows of a sparse matrix as MLlib stores vectors. Row ``i`` starts at entry ``offsets[i]``."""
    rows = len(offsets) - 1
    fields = {
        "type": np.zeros(rows, np.int8),
        "size": np.full(rows, length, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
