"""Measure a cell index's recall against exact search and tune its search budget.

The number of vectors a query must score depends on how well the data clusters, which no heuristic
can predict. However, a true neighbour is found if and only if its cell is probed. One exact search
and one pass over the centroids therefore give the minimum budget for each hit, and from that the
recall at every budget.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    percentile,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from townvoice.functions.matrices import quantize_in_place, to_matrix
from townvoice.functions.vectors import is_zero_vector
from townvoice.operators.cell_index import (
    SPREAD_WEIGHT,
    CellIndex,
    SearchBudget,
    score_cells,
)
from townvoice.operators.scans import scan_corpus
from townvoice.operators.similarity import (
    FilterConditions,
    InnerProductScorer,
    get_nullable_fields,
    knn_join,
)
from townvoice.sources.workspace import materialize

# With this many sample queries, a measured recall of 0.96 is about three standard errors above 0.9.
MAX_PROBES = 64
TARGET_RECALL = 0.96


def _score_assigned_cells(asked: pa.Table) -> np.ndarray:
    """Score each query against the cell in its row, using the same formula as `score_cells`."""
    embeddings = to_matrix(asked["embedding"])
    scores = quantize_in_place((embeddings * to_matrix(asked["centre"])).sum(axis=1))
    if "spread" in asked.column_names:
        variances = ((embeddings * to_matrix(asked["spread"])) ** 2).sum(axis=1)
        scores += SPREAD_WEIGHT * np.sqrt(quantize_in_place(variances))
    return scores


def _count_preceding_candidates(
    conditions: FilterConditions, asked: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Count filter-matching vectors in this task's cells probed before each query's target cell."""
    target_cells = asked["cell"].to_numpy()[:, None]
    target_scores = _score_assigned_cells(asked)[:, None]
    preceding = np.zeros(len(asked), np.int64)
    for cells, query_indices, scores, match_counts in score_cells(
        conditions, asked, batches
    ):
        target_cell = target_cells[query_indices]
        target_score = target_scores[query_indices]
        is_preceding = np.where(
            cells < target_cell, scores >= target_score, scores > target_score
        )
        preceding[query_indices] += (
            match_counts * (is_preceding & (cells != target_cell))
        ).sum(axis=1)
    yield asked.select(["query_id", "cell", "hits"]).append_column(
        "ahead", pa.array(preceding)
    )


def compute_required_candidates(
    queries: DataFrame,
    index: CellIndex,
    n: int = 10,
    conditions: FilterConditions | None = None,
) -> DataFrame:
    """Return each ``cell`` containing ``hits`` from the exact top `n` of a ``query_id``.

    A search finds those hits if and only if its budget is at least ``needed`` candidates.
    Zero-vector queries are excluded, since all vectors score equally against them.
    """
    queries = queries.filter(~is_zero_vector())
    scorer = InnerProductScorer(conditions=conditions)
    ground_truth = knn_join(queries, index.entries, n, scorer=scorer, carry=["cell"])
    hits_per_cell = ground_truth.groupBy("query_id", "cell").agg(
        count("*").alias("hits")
    )
    target_cells = hits_per_cell.join(
        index.cells.drop("region", "size", "kinds"), "cell"
    )
    query_cells = materialize(queries.drop("depth").join(target_cells, "query_id"))

    keys = ["query_id", "cell", "hits"]
    schema = StructType(
        [*get_nullable_fields(query_cells, *keys), *StructType.fromDDL("ahead long")]
    )
    kernel = partial(_count_preceding_candidates, conditions or FilterConditions())
    partial_counts = scan_corpus(
        query_cells, index.cells.drop("region", "size"), kernel, schema
    )
    return partial_counts.groupBy(keys).agg((F.sum("ahead") + 1).alias("needed"))


def recall_curve(
    queries: DataFrame,
    index: CellIndex,
    n: int = 10,
    conditions: FilterConditions | None = None,
) -> DataFrame:
    """Compute ``recall`` at `n` as the number of ``candidates`` doubles, up to the index size.

    ``complete_share`` is the fraction of queries with perfect recall, and ``is_default`` marks the
    index's default budget. A vector that only ties with a true hit does not count as one.
    """
    default_budget = min(index.effort.candidates(index.size), index.size)
    doublings = (n << step for step in range((index.size // n).bit_length()))
    budgets = lit(sorted({default_budget, index.size, *doublings})).cast("array<long>")
    hits_found = when(col("needed") <= col("candidates"), col("hits")).otherwise(0)
    return (
        compute_required_candidates(queries, index, n, conditions)
        .withColumn("candidates", explode(budgets))
        .groupBy("candidates", "query_id")
        .agg(F.sum(hits_found).alias("found"), F.sum("hits").alias("hits"))
        .groupBy("candidates")
        .agg(
            try_divide("candidates", lit(index.size)).alias("index_share"),
            (F.sum("found") / F.sum("hits")).alias("recall"),
            avg((col("found") == col("hits")).cast("int")).alias("complete_share"),
            (col("candidates") == default_budget).alias("is_default"),
        )
    )


def tune_search_params(
    queries: DataFrame,
    index: CellIndex,
    n: int = 10,
    recall: float = TARGET_RECALL,
    max_samples: int = MAX_PROBES,
) -> SearchBudget:
    """Return the index's search budget, raised as needed to reach `recall` on typical queries.

    Runs an exact search on at most `max_samples` queries, sampled by a hash of their ids.
    """
    if not 0 <= recall <= 1:
        raise ValueError(f"a recall lies between 0 and 1, and {recall} does not")
    sample = (
        queries.filter(~is_zero_vector())
        .orderBy(xxhash64("query_id"))
        .limit(max_samples)
    )
    required = compute_required_candidates(materialize(sample), index, n)
    (num_candidates,) = required.agg(
        percentile("needed", float(recall), col("hits"))
    ).first()
    fraction = (num_candidates or 0) / max(index.size, 1)
    return replace(index.effort, share=max(fraction, index.effort.share))
