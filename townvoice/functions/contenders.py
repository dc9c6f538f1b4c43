"""Task-local pruning of each query's top-k candidates using score bounds."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townvoice.functions.byte_codes import ByteCodes
from townvoice.functions.matrices import dense_ranks, normalize_rows

# Maps query indices and row indices to a boolean matrix of the pairs that pass the filter.
PairMask = Callable[[np.ndarray, np.ndarray], np.ndarray]

MIN_PAIRS_TO_SIFT = 2000

# Sized so that a batch of scores fits in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 16
_MIN_ROWS_AT_ONCE, _MAX_ROWS_AT_ONCE = 32, 512


class TopKCandidates:
    """Tracks the top ``k_per_query[q]`` rows for query ``q`` and any row that could outrank one.

    The current top k are the distinct IDs with the highest lower bounds, with ties going to the
    smaller ID. Once a query has k of them, the k-th lower bound becomes its threshold in `floors`.
    Other rows are retained while their upper bound is at least that threshold minus `margin`.
    """

    def __init__(self, embeddings: np.ndarray, k_per_query: np.ndarray, margin: float):
        self._lengths = np.linalg.norm(embeddings, axis=1)
        self._directions = normalize_rows(embeddings).astype(np.float32)
        self._absolute_sums = np.abs(normalize_rows(embeddings)).sum(axis=1)
        self._depths, self._margin = k_per_query, margin
        self.floors = np.where(k_per_query > 0, -np.inf, np.inf)
        self._pairs: list[pa.Table] = []
        self.leader_count = 0
        self._count = 0
        self._sift_at = MIN_PAIRS_TO_SIFT
        # A zero-vector query scores exactly 0 against every row, so its top k are the smallest IDs.
        self._blank = np.flatnonzero((self._lengths == 0) & (k_per_query > 0))
        self._last_blank_id: pa.Scalar | None = None

    def __len__(self) -> int:
        return self._count

    def offer(
        self, ids: pa.Array, codes: ByteCodes, pair_filter: PairMask | None = None
    ) -> None:
        """Add a batch of rows. Pairs that fail `pair_filter` are dropped and raise no threshold."""
        size = np.clip(
            _SCORE_BATCH_SIZE // len(self._depths), _MIN_ROWS_AT_ONCE, _MAX_ROWS_AT_ONCE
        )
        for start in range(0, len(ids), size):
            block = ByteCodes(*(field[start : start + size] for field in codes))
            cutoffs = np.full(len(self._depths), np.inf)
            np.divide(
                self.floors - self._margin,
                self._lengths,
                cutoffs,
                where=self._lengths > 0,
            )
            upper_bounds = block.upper_bounds(self._directions)
            is_candidate = upper_bounds >= cutoffs
            if pair_filter:
                active = np.flatnonzero(is_candidate.any(axis=0))
                is_candidate[:, active] &= pair_filter(
                    active, start + np.arange(len(upper_bounds))
                ).T
            rows, queries = np.divmod(np.flatnonzero(is_candidate), len(cutoffs))
            estimates = upper_bounds[rows, queries] - block.errors[rows]
            errors = block.pair_errors(rows, self._absolute_sums[queries])
            bounds = (
                np.array([estimates - errors, estimates + errors])
                * self._lengths[queries]
            )
            in_margin = bounds[1] >= self.floors[queries] - self._margin
            self._add(
                ids, start + rows[in_margin], queries[in_margin], *bounds[:, in_margin]
            )
        if len(self._blank):
            max_id = self._last_blank_id
            rows = (
                np.arange(len(ids))
                if max_id is None
                else np.flatnonzero(pc.less(ids, max_id))
            )
            for query in self._blank:
                matches = (
                    rows[pair_filter(np.array([query]), rows)[0]]
                    if pair_filter
                    else rows
                )
                self._add(
                    ids,
                    matches,
                    np.full(len(matches), query),
                    *np.zeros((2, len(matches)))
                )

    def sift(self) -> pa.Table | None:
        """Update the thresholds, prune, and return the remaining (``question``, ``id``) pairs.

        Every pair has an ``upper`` bound; only the current top k also have a ``lower`` bound.
        Returns None if there are no candidates.
        """
        if not self._count:
            return None
        pairs = pa.concat_tables(self._pairs).combine_chunks()
        queries = pairs["question"].to_numpy()
        id_ranks = dense_ranks(pairs["id"])
        lower_bounds = pairs["lower"].fill_null(-np.inf).to_numpy()
        order = np.lexsort([id_ranks, -lower_bounds, queries])
        _, first_indices = np.unique(
            (queries * len(id_ranks) + id_ranks)[order], return_index=True
        )
        order = order[np.sort(first_indices)]
        groups = queries[order]
        slots_left = (
            self._depths[groups]
            - np.arange(len(order))
            + np.searchsorted(groups, groups)
        )
        kth_indices = order[slots_left == 1]
        self.floors[queries[kth_indices]] = lower_bounds[kth_indices]
        if len(self._blank) and (self.floors[self._blank] == 0).all():
            zero_query_kth_indices = kth_indices[
                self._lengths[queries[kth_indices]] == 0
            ]
            self._last_blank_id = pc.max(pairs["id"].take(zero_query_kth_indices))

        is_top_k = np.zeros(len(pairs), bool)
        is_top_k[order[slots_left > 0]] = True
        self.leader_count = np.count_nonzero(is_top_k)
        in_margin = pairs["upper"].to_numpy() >= self.floors[queries] - self._margin
        pairs = pairs.set_column(2, "lower", pa.array(lower_bounds, mask=~is_top_k))
        self._keep(pairs.filter(is_top_k | in_margin & (self._lengths[queries] > 0)))
        return self._pairs[0]

    def release_followers(self) -> pa.Array:
        """Evict pairs outside the top k and return their distinct IDs, which remain candidates."""
        pairs = self.sift()
        self._keep(pairs.filter(pc.is_valid(pairs["lower"])))
        return pc.unique(pairs.filter(pc.is_null(pairs["lower"]))["id"])

    def _keep(self, pairs: pa.Table) -> None:
        self._pairs, self._count = [pairs], len(pairs)
        self._sift_at = max(MIN_PAIRS_TO_SIFT, 3 * len(pairs))

    def _add(self, ids: pa.Array, rows: np.ndarray, *columns: np.ndarray) -> None:
        if len(rows):
            names = ["id", "question", "lower", "upper"]
            self._pairs.append(pa.table([ids.take(rows), *columns], names))
            self._count += len(rows)
            if self._count > self._sift_at:
                self.sift()
