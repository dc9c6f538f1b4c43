"""ProbMinHash (Ertl, 2020) over weighted word shingles, computed locally within a task.

The probability that two texts' signatures collide in a register equals the probability Jaccard
similarity of their shingle distributions (Moulton and Jiang, 2018). For texts with no repeated
shingles, this is the ordinary Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from townvoice.llm import arrays
from townvoice.llm.arrays import GOLDEN_GAMMA, splitmix64
from townvoice.llm.words import Words, text_batch_slices, window_hashes

# Shingles are only compared between two texts, so a truncated hash is enough. The remaining bits
# of the 64-bit sort key hold the index of the text within its batch.
_HASH_BITS = 43
# Waiting times are quantized to multiples of 1/_TICKS, so their sums are identical across texts.
_TICKS = 1 << 32


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes in ascending order, weighted by relative frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of `size` lowercased words. A shorter text is one shingle if it has words."""
        hashes, weights, counts = [], [], []
        for batch_slice in text_batch_slices(texts):
            words = Words.of(texts[batch_slice], lower=True)
            starts, ends = words.windows(size, whole_if_short=True)
            text_indices = words.owners[starts]
            shingles = window_hashes(words.hashes(), starts, ends) >> (64 - _HASH_BITS)
            keys = np.sort(text_indices << _HASH_BITS | shingles.view(np.int64))
            run_starts, run_lengths = arrays.find_runs(keys)
            run_text_indices = text_indices[run_starts]
            hashes.append(keys[run_starts] & (2**_HASH_BITS - 1))
            weights.append(run_lengths / np.bincount(text_indices)[run_text_indices])
            counts.append(np.bincount(run_text_indices, minlength=len(words.counts)))
        offsets = arrays.sizes_to_offsets(np.concatenate(counts))
        return cls(np.concatenate(hashes), np.concatenate(weights), offsets)

    def _of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.hashes[span], self.weights[span]

    def _weights_in(self, text_index: int, query_hashes: np.ndarray) -> np.ndarray:
        hashes, weights = self._of_text(text_index)
        indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
        return np.where(hashes[indices] == query_hashes, weights[indices], 0)

    def similarity(self, query: int, candidate: int) -> float:
        """Return the probability Jaccard similarity of two texts. Both must have shingles.

        This is the sum, over shared shingles i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. After
        sorting by ``x / y``, the maximum is the y term before i and the x term from i onward.
        """
        hashes, y = self._of_text(candidate)
        x = self._weights_in(query, hashes)
        x, y = x[x > 0], y[x > 0]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = 1 - (np.cumsum(x) - x)
        y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())

    def similarity_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return upper bounds on `similarity` from shared weight alone; exact for equal weights."""
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        indices = arrays.ranges(self.bounds[candidates], sizes)
        starts = arrays.sizes_to_offsets(sizes)[:-1]
        weights = self._weights_in(query, self.hashes[indices])
        x = np.add.reduceat(weights, starts)
        y = np.add.reduceat(self.weights[indices] * (weights > 0), starts)
        return x * y / np.maximum(x + y - x * y, np.finfo(float).tiny)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return, for each text and register, a 16-bit hash of the earliest-arriving shingle.

        Each shingle is a Poisson process seeded by its hash, with its weight as the rate, and each
        arrival is assigned to a random register. A shingle stops once its clock passes the largest
        register minimum in its text, since it can no longer update any register. A text therefore
        costs about ``shingles + registers * log(registers)`` arrivals rather than their product.
        """
        counts = np.diff(self.bounds)
        min_times = np.full(len(counts) * num_registers, np.inf)
        register_hashes = np.zeros(len(min_times), np.int64)
        text_indices = arrays.sizes_to_parent_indices(counts)
        hashes = self.hashes
        weights = self.weights
        states = splitmix64(hashes)
        clocks = np.zeros(len(hashes), np.int64)
        while len(hashes):
            # High-weight shingles draw several arrivals at once so all clocks advance at a similar rate.
            draws = np.ceil(2 * num_registers * weights).astype(np.int64)
            parents = arrays.sizes_to_parent_indices(draws)
            offsets = arrays.sizes_to_offsets(draws)
            bits = splitmix64(
                states[parents] + arrays.ranges(1, draws).view(np.uint64) * GOLDEN_GAMMA
            )
            waits = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2**40)
            elapsed = arrays.sizes_to_offsets((waits * _TICKS).astype(np.int64))
            ticks = elapsed[1:] + (clocks - elapsed[offsets[:-1]])[parents]
            arrival_times = ticks / weights[parents]
            register_indices = (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
            slots = text_indices[parents] * num_registers + register_indices
            np.minimum.at(min_times, slots, arrival_times)
            earliest = np.flatnonzero(min_times[slots] == arrival_times)
            register_hashes[slots[earliest]] = hashes[parents[earliest]]

            last_draws = offsets[1:] - 1
            stop_times = min_times.reshape(-1, num_registers).max(axis=1)
            active = np.flatnonzero(
                arrival_times[last_draws] < stop_times[text_indices]
            )
            states = states[active] + draws[active].view(np.uint64) * GOLDEN_GAMMA
            clocks = ticks[last_draws[active]]
            text_indices = text_indices[active]
            hashes = hashes[active]
            weights = weights[active]
        salted = register_hashes.view(np.uint64).reshape(
            -1, num_registers
        ) + arrays.random_keys(0, num_registers)
        return splitmix64(salted).astype(np.uint16)
