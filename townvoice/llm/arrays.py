"""NumPy helpers for the ragged arrays that tasks work on: many lists laid end to end."""

import numpy as np
import pyarrow as pa

# The increment of the SplitMix64 generator: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one to random-looking ones, with SplitMix64's output function."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_keys(seed: int, count: int) -> np.ndarray:
    """`count` unrelated 64-bit keys that depend on `seed` alone."""
    start = splitmix64(np.array([seed % 2**64], np.uint64))
    return splitmix64(start + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each list of these sizes starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of lists of these sizes, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and sizes, end to end."""
    bounds = sizes_to_offsets(sizes)
    values = np.repeat(starts - bounds[:-1], sizes)
    values += np.arange(bounds[-1])
    return values


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of rows that are equal in all columns."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_new)
    return starts, np.diff(starts, append=len(is_new))


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in at least one of the ranges, which may overlap."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def to_list_array(values: pa.Array, owners: np.ndarray, count: int) -> pa.ListArray:
    """`count` Arrow lists, given the ascending list number of every value."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between consecutive bounds as Arrow values, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings end to end, and their bounds. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
