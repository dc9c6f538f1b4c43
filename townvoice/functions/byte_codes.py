"""Int8 scalar quantization of vectors, with a guaranteed bound on the score error.

A vector ``x`` is stored as ``step * codes``. For a query ``q``, Cauchy-Schwarz gives::

    |q . x - step * (q . codes)|  <=  |q| * |x - step * codes|

The dot product with the codes is computed in float32. For any summation order, this adds at most
``(d + 1) * 2**-24 * |q| * |step * codes|`` to first order (Higham, 2002, section 3.1). This term is
doubled to also cover higher-order terms and the rounding of the exact score in float64.
A vector's ``error`` is the sum of the quantization and rounding terms, so a score is within
``|q| * error`` of its estimate.

Each component's quantization error is at most half a step, which gives a second, tighter bound
for sparse queries.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townvoice.functions.matrices import ArrowColumn, concat_bytes, to_packed

_MAX_CODE = 127
_HEADER_BYTES = 16


class ByteCodes(NamedTuple):
    """A batch of quantized vectors: int8 `codes`, with a step size and error bound per row."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "ByteCodes":
        """Quantize the rows of a matrix. Each has its own step size, so no training is needed."""
        vectors = vectors.astype(np.float64, copy=False)
        steps = np.abs(vectors).max(axis=1) / _MAX_CODE
        scaled = vectors / np.where(steps > 0, steps, 1)[:, None]
        codes = np.rint(scaled)
        scaled -= codes
        residual_norms, code_norms = (
            np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (scaled, codes)
        )
        roundoff = (vectors.shape[1] + 1) * 2.0**-23
        return cls(
            codes.astype(np.int8),
            steps,
            steps * (residual_norms + roundoff * code_norms),
        )

    @classmethod
    def unpack(cls, column: ArrowColumn) -> "ByteCodes":
        """Deserialize a non-empty column produced by `packed`, without copying the codes."""
        if column.null_count:
            raise ValueError("a vector has no byte codes")
        if len(pc.unique(pc.binary_length(column))) > 1:
            raise ValueError("the vectors differ in dimension")
        rows = np.frombuffer(concat_bytes(column), np.int8).reshape(len(column), -1)
        return cls(
            rows[:, _HEADER_BYTES:],
            *rows[:, :_HEADER_BYTES].copy().view("<f8").T.copy(),
        )

    def packed(self) -> pa.Array:
        """Serialize each vector to binary: its step and error as doubles, then its codes."""
        header = np.column_stack([self.steps, self.errors]).astype("<f8").view(np.int8)
        return to_packed(np.hstack([header, self.codes]))

    def upper_bounds(self, unit_queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each (vector, unit query) pair.

        The bound exceeds the exact score by at most twice the vector's error.
        """
        if unit_queries.shape[1] != self.codes.shape[1]:
            dimensions = f"{unit_queries.shape[1]} and {self.codes.shape[1]}"
            raise ValueError(f"vectors differ in dimension: {dimensions}")
        products = (
            self.codes.astype(np.float32)
            @ unit_queries.astype(np.float32, copy=False).T
        )
        bounds = products * self.steps[:, None]
        bounds += self.errors[:, None]
        return bounds

    def pair_errors(self, rows: np.ndarray, query_l1_norms: np.ndarray) -> np.ndarray:
        """Return score error bounds for (row, unit query) pairs, given the queries' L1 norms."""
        roundoff = _MAX_CODE * (self.codes.shape[1] + 1) * 2.0**-23
        return np.minimum(
            self.errors[rows], query_l1_norms * self.steps[rows] * (0.5 + roundoff)
        )
