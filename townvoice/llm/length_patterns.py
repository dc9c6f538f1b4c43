"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

A *pattern* is a combination of chunk lengths packed into one sequence. All patterns of up to three
lengths that fill a sequence exactly are enumerated, their repeat counts are fitted by non-negative
least squares, and the chunks remaining after rounding are packed by best-fit decreasing. The cost
depends on the sequence length L (about L**2 / 12 patterns), not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

PRICING_ROUNDS = 30
GRADIENT_STEPS = 200
_TOLERANCE = 1e-9


class Pattern(NamedTuple):
    """A packing pattern for `repeats` sequences, each with ``lengths[n]`` chunks of length `n`."""

    lengths: Counter
    repeats: int


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill a sequence, one per column.

    A length of 0 marks an unused slot. ``histogram[n]`` is the number of chunks of length `n`, and
    its last index is the sequence length.
    """
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    triples = [np.zeros((3, 0), np.int32)]
    for first in np.flatnonzero(is_present):
        remaining = capacity - first
        second = np.arange(-(-remaining // 2), min(first, remaining) + 1)
        second = second[is_present[second] & is_present[remaining - second]]
        triples.append(
            np.array(
                [np.full_like(second, first), second, remaining - second], np.int32
            )
        )
    return np.hstack(triples)


def _count_used_chunks(
    patterns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), size)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Refine the repeat counts of `patterns` by accelerated projected gradient descent."""
    size = len(histogram)
    # The Hessian's row sums bound the curvature, giving a safe step size for each pattern.
    curvature = (weights * _count_used_chunks(patterns, np.ones_like(repeats), size))[
        patterns
    ].sum(0)
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        weighted_residual = weights * (
            histogram - _count_used_chunks(patterns, lookahead, size)
        )
        updated = np.maximum(
            lookahead + weighted_residual[patterns].sum(0) / curvature, 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the sum of squared per-length token residuals.

    Only an active set is fitted at a time. Each round adds the pattern with the steepest gradient
    for every leading length, and drops patterns whose count fell to zero. This keeps the solution
    sparse, which limits rounding error.
    """
    weights = np.linspace(0, 1, len(histogram)) ** 2
    repeats = np.zeros(patterns.shape[1])
    active = np.zeros(0, np.int64)
    group_starts = np.flatnonzero(np.diff(patterns[0], prepend=0))
    for _ in range(PRICING_ROUNDS if len(repeats) else 0):
        used_counts = _count_used_chunks(
            patterns[:, active], repeats[active], len(histogram)
        )
        gains = (weights * (histogram - used_counts))[patterns].sum(0)
        steepest = group_starts + [
            group.argmax() for group in np.split(gains, group_starts[1:])
        ]
        active = np.union1d(active, steepest[gains[steepest] > _TOLERANCE])
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram, weights
        )
        active = active[repeats[active] > 0]
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round repeats, capped by the available chunks; return the patterns and residual histogram."""
    residual = histogram.copy()
    selected = []
    rounded = np.rint(repeats).astype(np.int64)
    for idx in sorted(np.flatnonzero(rounded), key=lambda idx: -repeats[idx]):
        lengths = Counter(filter(None, patterns[:, idx].tolist()))
        if count := min(
            rounded[idx],
            *(residual[n] // per_sequence for n, per_sequence in lengths.items()),
        ):
            residual[list(lengths)] -= count * np.array(list(lengths.values()))
            selected.append(Pattern(lengths, int(count)))
    return selected, residual


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack chunks longest first into the fullest sequence they fit, batching equal lengths."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, list[Pattern]] = {}
    free_spaces: list[int] = []

    def add_pattern(free_space: int, lengths: Counter, repeats: int) -> None:
        if repeats and lengths:
            by_free_space.setdefault(free_space, []).append(Pattern(lengths, repeats))
            insort(free_spaces, free_space)

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_idx) if best_idx < len(free_spaces) else capacity
            )
            lengths, repeats = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (Counter(), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            add_pattern(free_space, lengths, repeats - num_filled)
            add_pattern(
                free_space - per_sequence * length,
                lengths + Counter({length: per_sequence}),
                num_filled,
            )
            remaining -= per_sequence * num_filled
    return [pattern for group in by_free_space.values() for pattern in group]


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that cover the histogram exactly: fitted ones first, then best-fit ones."""
    patterns = exact_patterns(histogram)
    fitted, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return fitted + best_fit_decreasing(residual)
