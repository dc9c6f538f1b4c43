"""Column expressions for vectors in array or packed form (see `matrices`).

The arithmetic runs on Arrow batches: Spark interprets ``aggregate`` and ``zip_with`` element by
element, which takes about twice as long as a round trip through NumPy.
"""

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, arrow_udf
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from townvoice.functions.byte_codes import ByteCodes
from townvoice.functions.matrices import to_lists, to_matrix, to_packed, normalize_rows
from townvoice.schemas import BYTE_CODES, DOUBLE, VECTOR

STORED_VECTOR_SCHEMA = StructType(
    [StructField(name, BinaryType()) for name in ("embedding", BYTE_CODES)]
)


def arrow_function(
    return_type: DataType,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator like ``arrow_udf`` that creates a new UDF on each call.

    A module-level ``arrow_udf`` would stay bound to the first Spark session that used it.
    """

    def decorator(func: Callable[..., pa.Array]) -> Callable[..., Column]:
        return wraps(func)(lambda *columns: arrow_udf(func, return_type)(*columns))

    return decorator


def is_zero_vector(column: str = "embedding") -> Column:
    """Return true if the array contains only zeros."""
    return (array_max(column) == 0) & (array_min(column) == 0)


@arrow_function(DOUBLE)
def norm(vectors: pa.Array) -> pa.Array:
    """Compute the L2 norm of each vector in double precision."""
    return pa.array(np.linalg.norm(to_matrix(vectors), axis=1))


@arrow_function(VECTOR)
def unit_vector(vectors: pa.Array) -> pa.Array:
    """L2-normalize each vector and return it as float32. Zero vectors are unchanged."""
    return to_lists(normalize_rows(to_matrix(vectors)).astype(np.float32))


@arrow_function(BinaryType())
def pack(vectors: pa.Array) -> pa.Array:
    """Serialize each vector as packed float32 values."""
    return to_packed(to_matrix(vectors).astype(np.float32))


def to_stored_forms(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to `STORED_VECTOR_SCHEMA`: packed float32 values and their int8 codes."""
    embeddings = matrix.astype(np.float32)
    field_arrays = [to_packed(embeddings), ByteCodes.of(embeddings).packed()]
    return pa.StructArray.from_arrays(field_arrays, STORED_VECTOR_SCHEMA.names)


@arrow_function(STORED_VECTOR_SCHEMA)
def stored_forms(vectors: pa.Array) -> pa.Array:
    """Return a struct of each vector's packed and quantized forms, as kept in a vector store."""
    return to_stored_forms(to_matrix(vectors))


@arrow_function(VECTOR)
def unpack(vectors: pa.Array) -> pa.Array:
    """Deserialize packed vectors to float32 arrays, preserving nulls."""
    if vectors.null_count == len(vectors):
        return pa.nulls(len(vectors), pa.list_(pa.float32()))
    is_null = vectors.is_null().to_numpy(zero_copy_only=False)
    arrays = to_lists(to_matrix(vectors.drop_null()).astype(np.float32))
    return arrays.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))
