"""Conversions between Arrow columns and NumPy arrays, for code that runs inside Spark tasks.

A vector column is either ``array<float>`` or *packed*: one ``binary`` value holding the raw bytes.
Spark transfers a packed vector with a single copy instead of one call per element, so vectors are
packed inside jobs and stores, and returned as arrays in results.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray

# Maps ASCII letters to lowercase, digits to themselves and every other byte to a space.
_WORD_BYTES = bytes(
    ord(char.lower() if char in string.ascii_letters + string.digits else " ")
    for char in map(chr, range(256))
)
_SCORE_GRID = 2.0**36
_BLOCK_ROWS = 256


def concat_bytes(column: ArrowColumn) -> pa.Buffer:
    """Return the values of a null-free binary column as one contiguous buffer."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[int(bounds[0]) : int(bounds[-1])]


def to_matrix(column: ArrowColumn, packed_dtype: DTypeLike = np.float32) -> np.ndarray:
    """Convert a non-empty vector column to a float64 matrix with one row per vector."""
    if column.null_count:
        raise ValueError("a vector is null")
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        lengths = pc.binary_length(column)
        values = np.frombuffer(concat_bytes(column), packed_dtype)
    else:
        lengths = pc.list_value_length(column)
        values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    if len(pc.unique(lengths)) > 1:
        raise ValueError("the vectors differ in dimension")
    return values.reshape(len(column), -1).astype(np.float64)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list column, preserving the dtype."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a packed binary column, preserving the dtype."""
    bytes_per_row = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(bytes_per_row), len(matrix), buffers).cast(
        pa.binary()
    )


def split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split rows into blocks to limit memory use when multiplying by a large matrix."""
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round half away from zero, matching SQL rounding."""
    scale = 10.0**decimals
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale


def quantize_in_place(values: np.ndarray) -> np.ndarray:
    """Round off the low-order bits of dot products in place, so equal vectors score the same.

    Those bits depend on the summation order, and therefore on how Spark batches the rows.
    The quantization step is a power of two, far finer than float32 precision.
    """
    values *= _SCORE_GRID
    np.rint(values, out=values)
    values /= _SCORE_GRID
    return values


def inner_products(
    left: np.ndarray, right: np.ndarray, decimals: int | None = None
) -> np.ndarray:
    """Compute pairwise inner products of rows, rounded to `decimals` if given, else quantized."""
    if left.shape[1] != right.shape[1]:
        raise ValueError(
            f"vectors differ in dimension: {left.shape[1]} and {right.shape[1]}"
        )
    scores = left @ right.T
    return (
        quantize_in_place(scores)
        if decimals is None
        else round_half_up(scores, decimals)
    )


def dense_ranks(column: ArrowColumn) -> np.ndarray:
    """Return the zero-based dense rank of each value, in Spark's sort order."""
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64) - 1


class Postings(NamedTuple):
    """Term frequencies for a batch of texts, sorted by term code.

    Text ``rows[n]`` contains the term ``vocabulary[codes[n]]`` exactly ``counts[n]`` times.
    """

    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def postings(texts: Sequence[str]) -> Postings:
    """Build postings for a batch of texts, tokenized as in `townvoice.functions.text.words`."""
    cleaned = pa.array(
        [text.encode().translate(_WORD_BYTES) for text in texts], pa.string()
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = pc.list_parent_indices(tokens).to_numpy()
    pairs, counts = np.unique(codes * np.int64(len(texts)) + rows, return_counts=True)
    codes, rows = np.divmod(pairs, len(texts))
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return Postings(rows[is_word], codes[is_word], counts[is_word], encoded.dictionary)
