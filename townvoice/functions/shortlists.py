"""Task-local accumulation of the top-k rows for each query."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EXCLUDED = -np.inf

MIN_ENTRIES_TO_SORT = 50_000


class ScoreBlock(NamedTuple):
    """``scores[i, j]`` is the score of batch row ``rows[j]`` for query ``questions[i]``."""

    questions: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class TopKAccumulator:
    """Accumulates the top ``k_per_query[q]`` distinct IDs for each query ``q``.

    `key_columns` lists the ID column followed by any other tiebreakers. Rows are ranked by
    descending score, then by ascending key. Duplicate IDs keep only their highest-ranked row.

    Rows scoring below a query's threshold in `floors` are dropped. Thresholds start at
    `min_scores`, where given, and `result` raises them to the k-th score once a query has k rows.
    """

    def __init__(
        self,
        k_per_query: np.ndarray,
        key_columns: Sequence[str],
        min_scores: np.ndarray | float = np.nan,
    ):
        self._id = key_columns[0]
        self._tie_order = [(name, "ascending") for name in key_columns]
        self._depths = k_per_query
        self.floors = np.where(
            k_per_query > 0, np.fmax(min_scores, np.finfo(np.float64).min), np.inf
        )
        self._entries: list[pa.Table] = []
        self._sort_at = MIN_ENTRIES_TO_SORT

    def offer(self, batch: pa.Table, blocks: Iterable[ScoreBlock]) -> None:
        """Add a batch of rows with their scores. Pairs that score `EXCLUDED` are skipped."""
        # Even with duplicate IDs, the batch's top n distinct IDs are in its top `max_rows[n]` rows.
        id_counts = pc.value_counts(batch[self._id]).field("counts").to_numpy()
        max_rows = np.concatenate([[0], np.cumsum(np.sort(id_counts)[::-1])])
        row_limits = max_rows[np.clip(self._depths, 0, len(id_counts))]

        selected = []
        for queries, rows, scores in blocks:
            mask = scores >= self.floors[queries, None]
            exceeds_limit = np.count_nonzero(mask, axis=1) > row_limits[queries]
            for limit in np.unique(row_limits[queries][exceeds_limit]):
                needs_pruning = exceeds_limit & (row_limits[queries] == limit)
                mask[needs_pruning] = self._best(
                    scores[needs_pruning], limit, batch, rows
                )
            i, j = np.divmod(np.flatnonzero(mask), len(rows))
            selected.append((queries[i], rows[j], scores[i, j]))
        if selected:
            queries, rows, scores = map(np.concatenate, zip(*selected, strict=True))
            entries = batch.take(rows).append_column("score", pa.array(scores))
            self._entries.append(entries.append_column("question", pa.array(queries)))
        if sum(entries.num_rows for entries in self._entries) > self._sort_at:
            self._entries = [self.result()]
            self._sort_at = max(self._sort_at, 3 * self._entries[0].num_rows)

    def result(self) -> pa.Table | None:
        """Return the top-k rows with ``score`` and ``question``, or None if nothing was added."""
        if not self._entries:
            return None
        table = pa.concat_tables(self._entries)
        table = table.sort_by(
            [("question", "ascending"), ("score", "descending"), *self._tie_order]
        )

        ids = table[self._id].combine_chunks().dictionary_encode()
        pair_keys = (
            table["question"].to_numpy() * len(ids.dictionary) + ids.indices.to_numpy()
        )
        deduped = np.sort(np.unique(pair_keys, return_index=True)[1])
        queries = table["question"].to_numpy()[deduped]
        scores = table["score"].to_numpy()[deduped]

        ranks = np.arange(1, len(deduped) + 1) - np.searchsorted(queries, queries)
        is_kth = ranks == self._depths[queries]
        self.floors[queries[is_kth]] = scores[is_kth]
        return table.take(deduped[ranks <= self._depths[queries]])

    def _best(
        self, scores: np.ndarray, limit: int, batch: pa.Table, rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each query's top `limit` scores, plus up to `limit` additional ties."""
        cutoffs = np.partition(scores, -limit, axis=1)[:, -limit]
        mask = scores >= cutoffs[:, None]
        queries_with_excess_ties = np.flatnonzero(
            np.count_nonzero(mask, axis=1) > 2 * limit
        )
        if len(queries_with_excess_ties):
            key_order = pc.sort_indices(batch.take(rows), self._tie_order).to_numpy()
            for i in queries_with_excess_ties:
                mask[i, key_order[scores[i, key_order] == cutoffs[i]][limit:]] = False
        return mask
