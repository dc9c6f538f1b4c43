"""Exact top-k retrieval with block-max WAND (Broder et al., 2003; Ding and Suel, 2011).

All posting lists share the same block boundaries, so a block is a range of documents. A batch of
queries traverses the lists together, one block at a time, and each query tracks a threshold: its
k-th best score so far. Three progressively tighter upper bounds are checked against that threshold.

1. WAND: a query's pivot is the first block at which the overall maxima of the lists with cursors
   at or before it sum to at least the threshold. Cursors skip to the earliest pivot.
2. Block-max: the sum of the lists' maxima within that block must also reach the threshold.
3. Partial evaluation: short lists are scored per document, and long lists are bounded by a float32
   matrix product. Only documents that can still reach the threshold are scored exactly.
"""

from dataclasses import dataclass

import numpy as np

from townvoice.llm import arrays

BLOCK_DOCUMENTS = 16_384

# Impacts are multiples of 1/_QUANTIZATION_STEPS, so sums and ties are exact in any summation order.
_QUANTIZATION_STEPS = 1 << 28
# Roughly this many matrix product cells cost as much as adding one posting to one query's score.
_CELLS_PER_POSTING = 150
# Postings are stored in rows of this width, since copying a row costs little more than one value.
_ROW_POSTINGS = 16
# These limit the working memory used to score a block.
_LONG_LIST_CELLS = 1 << 22
_QUERY_BATCH_SIZE = 128
_NO_HIT = np.finfo(float).tiny


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists of (document, impact). An entry is the part of one list within one block.

    Each entry occupies whole rows of `places` and `impacts`; its last row is zero-padded.
    """

    ids: np.ndarray
    block_size: int
    places: np.ndarray
    impacts: np.ndarray
    entry_keys: np.ndarray
    entry_bounds: np.ndarray
    block_maxima: np.ndarray
    list_maxima: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        terms: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_DOCUMENTS,
    ) -> "InvertedIndex":
        """Build an index from postings sorted by term, then by document index into `ids`."""
        impacts = np.ceil(impacts * _QUANTIZATION_STEPS) / _QUANTIZATION_STEPS
        blocks, positions = np.divmod(doc_indices.astype(np.int32), block_size)
        starts, sizes = arrays.find_runs(terms, blocks)
        block_maxima = np.maximum.reduceat(impacts, starts)
        list_starts, entry_counts = arrays.find_runs(terms[starts])
        list_maxima = np.repeat(
            np.maximum.reduceat(block_maxima, list_starts), entry_counts
        )
        # A trailing sentinel entry keeps every cursor in bounds.
        keys = np.append(terms[starts] << 32 | blocks[starts], np.iinfo(np.int64).max)
        maxima = np.append(block_maxima, 0), np.append(list_maxima, 0)
        offsets = arrays.sizes_to_offsets(np.append(-(-sizes // _ROW_POSTINGS), 0))
        shape = (offsets[-1], _ROW_POSTINGS)
        flat_idx = arrays.ranges(offsets[:-2] * _ROW_POSTINGS, sizes)
        position_rows = np.zeros(shape, np.min_scalar_type(block_size))
        impact_rows = np.zeros(shape)
        position_rows.ravel()[flat_idx], impact_rows.ravel()[flat_idx] = (
            positions,
            impacts,
        )
        return cls(ids, block_size, position_rows, impact_rows, keys, offsets, *maxima)

    @property
    def blocks(self) -> int:
        """The number of blocks in the index."""
        return -(-len(self.ids) // self.block_size)

    def seek(self, terms: np.ndarray, block: int) -> np.ndarray:
        """Return a cursor to each term's first entry at or after `block`."""
        return np.searchsorted(self.entry_keys, terms << 32 | block)

    def block_at(self, terms: np.ndarray, cursors: np.ndarray) -> np.ndarray:
        """Return each cursor's current block, or `blocks` if its list is exhausted."""
        return np.minimum(self.entry_keys[cursors] - (terms << 32), self.blocks)

    def rows_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start row and row count of each entry."""
        starts = self.entry_bounds[entries]
        return starts, self.entry_bounds[entries + 1] - starts

    def add_up(self, rows: np.ndarray, num_docs: int) -> np.ndarray:
        """Sum impacts by document over the given rows of one block."""
        positions = self.places.take(rows, axis=0)
        impacts = self.impacts.take(rows, axis=0)
        return np.bincount(positions.ravel(), impacts.ravel(), num_docs)

    def as_columns(self, entries: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the impacts of one block's entries as a dense document-by-entry matrix."""
        starts, sizes = self.rows_of(entries)
        rows = arrays.ranges(starts, sizes)
        width = len(entries)
        cells = self.places.take(rows, axis=0) * np.intp(width)
        cells += np.repeat(np.arange(width), sizes)[:, None]
        impacts = self.impacts.take(rows, axis=0).ravel()
        return np.bincount(cells.ravel(), impacts, num_docs * width).reshape(
            num_docs, width
        )


class QueryBatch:
    """A batch of queries and their running top-k hits across any number of indexes.

    A query's score for a document is the sum of the impacts of its terms. Ties go to smaller ids.
    """

    def __init__(self, count: int, query_idx: np.ndarray, terms: np.ndarray, k: int):
        self.terms, term_idx = np.unique(terms, return_inverse=True)
        by_query = np.argsort(query_idx, kind="stable")
        self.slots, self.askers = (
            arr[by_query].astype(np.int32) for arr in (term_idx, query_idx)
        )
        self.scores = np.full((count, k), _NO_HIT)
        self.ids = np.zeros((count, k), np.int64)
        self.fully_scored = 0

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of every hit."""
        is_hit = self.scores > _NO_HIT
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]

    def search(self, index: InvertedIndex) -> None:
        """Search `index` and merge the results into each query's top-k hits."""
        num_queries = len(self.scores)
        num_blocks = index.blocks
        terms = self.terms
        cursors = index.seek(terms, 0)
        is_indexed = (index.block_at(terms, cursors) < num_blocks)[self.slots]
        query_idx, term_idx = (
            arr[is_indexed].astype(np.intp) for arr in (self.askers, self.slots)
        )
        list_maxima = index.list_maxima[cursors][term_idx]
        row_offsets = query_idx * (num_blocks + 1)

        while True:
            thresholds = self.scores[:, -1]
            cursor_blocks = index.block_at(terms, cursors)
            increments = np.bincount(
                row_offsets + cursor_blocks[term_idx],
                list_maxima,
                num_queries * (num_blocks + 1),
            )
            upper_bounds = increments.reshape(num_queries, -1)[:, :-1].cumsum(axis=1)
            pivots = (upper_bounds < thresholds[:, None]).sum(axis=1)
            block = pivots.min()
            if block == num_blocks:
                return
            cursors[cursor_blocks < block] = index.seek(
                terms[cursor_blocks < block], block
            )
            in_block = index.block_at(terms, cursors) == block
            block_maxima = np.where(in_block, index.block_maxima[cursors], 0)[term_idx]
            is_active = (pivots == block) & (
                np.bincount(query_idx, block_maxima, num_queries) >= thresholds
            )
            if is_active.any():
                pair_idx = np.flatnonzero(is_active[query_idx] & (block_maxima > 0))
                active_queries = np.flatnonzero(is_active)
                rows = (np.cumsum(is_active) - 1)[query_idx[pair_idx]]
                self._evaluate(
                    index, block, active_queries, rows, term_idx[pair_idx], cursors
                )
            cursors += in_block

    def _evaluate(
        self,
        index: InvertedIndex,
        block: int,
        queries: np.ndarray,
        rows: np.ndarray,
        term_idx: np.ndarray,
        cursors: np.ndarray,
    ) -> None:
        """Score a block for `queries`, where ``queries[rows[i]]`` contains term ``term_idx[i]``."""
        ids = index.ids[block * index.block_size :][: index.block_size]
        queries_per_term = np.bincount(term_idx, minlength=len(cursors))
        costs = queries_per_term * index.rows_of(cursors)[1] * _ROW_POSTINGS
        long_lists = np.flatnonzero(
            costs * _CELLS_PER_POSTING > len(queries) * len(ids)
        )
        long_lists = long_lists[
            np.argsort(-costs[long_lists])[
                : _LONG_LIST_CELLS // max(len(ids), len(queries))
            ]
        ]
        columns = np.full(len(cursors), -1)
        columns[long_lists] = np.arange(len(long_lists))
        is_long = columns[term_idx] >= 0
        query_matrix = np.zeros((len(queries), len(long_lists)), np.float32)
        query_matrix[rows[is_long], columns[term_idx[is_long]]] = 1
        impacts = index.as_columns(cursors[long_lists], len(ids))
        impacts_f32 = impacts.astype(np.float32)
        starts, sizes = index.rows_of(cursors[term_idx[~is_long]])
        offsets = np.searchsorted(rows[~is_long], np.arange(len(queries) + 1))

        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            approx_scores = (
                query_matrix[batch_start : batch_start + _QUERY_BATCH_SIZE]
                @ impacts_f32.T
            )
            for row, long_scores in enumerate(approx_scores, batch_start):
                query_slice = slice(offsets[row], offsets[row + 1])
                short_scores = index.add_up(
                    arrays.ranges(starts[query_slice], sizes[query_slice]), len(ids)
                )
                candidates = self._hopeful(
                    queries[row], short_scores + long_scores, len(long_lists)
                )
                if len(candidates):
                    scores = (
                        short_scores[candidates]
                        + impacts[candidates] @ query_matrix[row]
                    )
                    self._admit(queries[row], ids[candidates], scores)
        self.fully_scored += len(queries) * len(ids)

    def _hopeful(
        self, query: int, estimates: np.ndarray, num_roundings: int
    ) -> np.ndarray:
        """Return top-k candidates, allowing for `num_roundings` rounding errors per estimate."""
        k = self.scores.shape[1]
        margin = 1 - (num_roundings + 2) * 2.0**-22
        (candidates,) = (estimates >= self.scores[query, -1] * margin).nonzero()
        if len(candidates) <= k:
            return candidates
        estimates = estimates[candidates]
        return candidates[estimates >= np.partition(estimates, -k)[-k] * margin]

    def _admit(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids = np.concatenate([self.ids[query], ids])
        scores = np.concatenate([self.scores[query], scores])
        top_k = np.lexsort([ids, -scores])[: self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[top_k], ids[top_k]
