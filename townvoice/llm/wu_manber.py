"""Wu-Manber (1994) multi-pattern matching over sequences of word ids."""

from dataclasses import dataclass

import numpy as np

from townvoice.llm import arrays
from townvoice.llm.arrays import GOLDEN_GAMMA

# The text is split into lanes of this many positions, whose cursors advance in one vectorized step.
_LANE = 128
_HIGH_32_BITS_MASK = 0xFFFFFFFF00000000


def _hash_before(symbols: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(count, 0, -1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * GOLDEN_GAMMA
    return hashes


def _bucket_keys(
    symbols: np.ndarray, ends: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Combine the last block's hash with the prefix hash, which subdivides large buckets."""
    prefix_hashes = _hash_before(symbols, ends - block_size, length - block_size)
    return (
        _hash_before(symbols, ends, block_size) & _HIGH_32_BITS_MASK
        | prefix_hashes >> 32
    )


@dataclass(frozen=True)
class WuManber:
    """Shift and hash tables for patterns of a single `length`, stored as slices of `symbols`.

    The shortest pattern limits the maximum shift, so each length gets its own tables.
    """

    symbols: np.ndarray
    length: int
    block: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    pattern_ends: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, ends: np.ndarray, length: int
    ) -> tuple["WuManber", np.ndarray]:
        """Index the slices ending at `ends` and return the matcher and each slice's pattern id.

        Identical slices share a pattern id.
        """
        block_size = min(3, (length + 1) // 2)
        table_bits = max(12, (8 * len(ends)).bit_length())
        max_shift = length - block_size + 1
        shifts = np.full(1 << table_bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            shifts[
                _hash_before(symbols, ends - shift, block_size) >> (64 - table_bits)
            ] = shift

        keys = _bucket_keys(symbols, ends, length, block_size)
        order = np.argsort(keys)
        keys, ends = keys[order], ends[order]
        is_new = np.arange(len(ends)) == 0
        for offset in range(1, length + 1):
            is_new[1:] |= np.diff(symbols[ends - offset]) != 0
        pattern_ids = np.empty(len(ends), np.int64)
        pattern_ids[order] = np.cumsum(is_new) - 1
        return (
            cls(symbols, length, block_size, shifts, keys[is_new], ends[is_new]),
            pattern_ids,
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in `text`, including overlaps."""
        ends = self.possible_ends(text)
        keys = _bucket_keys(text, ends, self.length, self.block)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        ends = np.repeat(ends, bucket_sizes)
        pattern_ids = arrays.ranges(bucket_starts, bucket_sizes)
        for offset in range(1, self.length + 1):
            is_match = (
                text[ends - offset]
                == self.symbols[self.pattern_ends[pattern_ids] - offset]
            )
            ends = ends[is_match]
            pattern_ids = pattern_ids[is_match]
        return ends - self.length, pattern_ids

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Scan `text` with the shift table and return the candidate end positions (zero shift)."""
        unused_bits = 65 - len(self.shifts).bit_length()
        cursors = np.arange(self.length, len(text) + 1, _LANE)
        lane_ends = np.minimum(cursors + _LANE, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[_hash_before(text, cursors, self.block) >> unused_bits]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)
