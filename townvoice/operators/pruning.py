"""Exact nearest neighbour search that prunes using quantized vectors a quarter of the size.

The first pass reads only `ByteCodes`, which give every score a lower and an upper bound. If `n`
distinct ids have a lower bound at or above a threshold (the *floor*), no vector with an upper bound
below it can be in the top `n` or tie with them. Only the remaining vectors are fetched and ranked
by the regular `knn_join`, so scores and ties are the same as without pruning.

With `FilterConditions`, only rows that match a query's filter count towards its floor, so a
selective filter never loses results to higher-scoring rows that it excludes.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, ifnull, lit
from pyspark.sql.types import StructField, StructType

from townvoice.functions.byte_codes import ByteCodes
from townvoice.functions.contenders import TopKCandidates
from townvoice.functions.matrices import to_matrix
from townvoice.operators.distribution import broadcast_if_small, long_task_count
from townvoice.operators.ranking import top_n
from townvoice.operators.scans import scan_corpus
from townvoice.operators.similarity import (
    FilterConditions,
    InnerProductScorer,
    get_nullable_fields,
    knn_join,
    with_depth,
)
from townvoice.schemas import BYTE_CODES
from townvoice.sources.layouts import Keys
from townvoice.sources.workspace import cached, materialize

# If a task holds more unpruned pairs than this beyond its top k, e.g. with many identical vectors,
# it stops tracking their bounds and emits only their ids.
MAX_OPEN_PAIRS = 1_000_000

_BOUNDS_SCHEMA = "lower double, upper double, cut double"
_MIN_ROUNDING_STEP = 1e-10


def _bound_scores(
    asked: pa.Table,
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    margin: float,
    conditions: FilterConditions | None,
    tasks: int,
) -> Iterator[pa.Table]:
    """Yield a task's `TopKCandidates`, assuming the top rows are spread evenly across `tasks`.

    If this keeps fewer top candidates than a query requests, also emit the local cutoff as ``cut``.
    """
    embeddings = to_matrix(asked["embedding"])
    depths = asked["depth"].to_numpy()
    oversampled_depths = np.minimum(depths, 2 * depths // tasks + 48)
    local_depths = np.where(embeddings.any(axis=1), oversampled_depths, depths)
    candidates = TopKCandidates(embeddings, local_depths, margin)

    def build_output(question: pa.Array, **columns: pa.Array) -> pa.Table:
        columns |= {name: asked[name].take(question) for name in ("query_id", "depth")}
        return pa.table(
            [columns.get(name, pa.nulls(len(question))) for name in names], names
        )

    for batch in batches:
        filter_mask = conditions and conditions.mask(asked, batch)
        candidates.offer(
            batch.column(0), ByteCodes.unpack(batch[BYTE_CODES]), filter_mask
        )
        if len(candidates) - candidates.leader_count > MAX_OPEN_PAIRS:
            ids = candidates.release_followers()
            yield build_output(pa.nulls(len(ids), pa.int64()), id=ids)
    if (pairs := candidates.sift()) is not None:
        yield build_output(**{name: pairs[name] for name in pairs.column_names})
        truncated = np.flatnonzero(
            (local_depths < depths) & np.isfinite(candidates.floors)
        )
        yield build_output(truncated, cut=candidates.floors[truncated] - margin)


def _select_vector_format(
    vectors: DataFrame, vector_col: str, conditions: FilterConditions | None
) -> DataFrame:
    """Select the id, one of the two stored vector formats, and any filter columns."""
    filter_cols = conditions.columns if conditions else ()
    return vectors.select(
        *dict.fromkeys([vectors.columns[0], vector_col, *filter_cols])
    )


def prune_vectors(
    questions: DataFrame,
    vectors: DataFrame,
    n: int,
    decimals: int | None = None,
    conditions: FilterConditions | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with their ``floor``, and the candidate (``query_id``, id) pairs.

    An id with a null ``query_id`` is a top-`n` candidate for every query.

    For large `n`, each task initially keeps only about twice its share. If a task's cutoff is above
    the global floor, it may have dropped a hit, so the codes are rescanned for those queries.
    """
    id_column = vectors.columns[0]
    tasks = long_task_count(vectors)
    quantized = _select_vector_format(vectors, BYTE_CODES, conditions)
    questions = with_depth(questions, n)
    id_field = StructField("id", quantized.schema[id_column].dataType)
    fields = [*get_nullable_fields(questions, "query_id", "depth"), id_field]
    schema = StructType([*fields, *StructType.fromDDL(_BOUNDS_SCHEMA)])
    # Scores up to one rounding step apart can tie after rounding.
    margin = 2 * max(_MIN_ROUNDING_STEP, 0 if decimals is None else 10.0**-decimals)

    def scan_bounds(queries: DataFrame, num_tasks: int) -> DataFrame:
        kernel = partial(
            _bound_scores, names=schema.names, margin=margin, conditions=conditions
        )
        return scan_corpus(queries, quantized, partial(kernel, tasks=num_tasks), schema)

    def compute_floors(bounds: DataFrame) -> DataFrame:
        bounded = bounds.dropna(subset="lower")
        order = [desc("lower"), "id"]
        # Deduplicate by id, since tasks may round the bounds of duplicate vectors differently.
        deduped = top_n(bounded, ["query_id", "id"], order, 1, cut_by_tasks=tasks).drop(
            "rank"
        )
        ranked = top_n(
            deduped, ["query_id"], order, n, ties_share_rank=True, cut_by_tasks=tasks
        )
        cutoffs = (
            ranked.filter("rank = depth")
            .drop("rank")
            .union(bounds.dropna(subset="cut"))
        )
        floor = F.min("lower") - margin
        needs_rescan = F.max("cut") > ifnull(floor, lit(-np.inf))
        per_query = cutoffs.groupBy("query_id")
        return materialize(
            per_query.agg(floor.alias("floor"), needs_rescan.alias("is_unsure"))
        )

    with ExitStack() as stack:
        bounds = stack.enter_context(cached(scan_bounds(questions, tasks)))
        floors = compute_floors(bounds)
        query_count, rescan_count = floors.agg(
            count("*"), count_if("is_unsure")
        ).first()
        if rescan_count:
            rescan_queries = questions.join(
                floors.filter("is_unsure"), "query_id", "left_semi"
            )
            bounds = bounds.union(
                stack.enter_context(cached(scan_bounds(rescan_queries, 1)))
            )
            floors = compute_floors(bounds)
        floors = broadcast_if_small(floors.drop("is_unsure"), query_count)
        is_pruned = (col("upper") < col("floor")).eqNullSafe(True)
        candidates = (
            bounds.dropna(subset="id")
            .join(floors, "query_id", "left")
            .filter(~is_pruned)
        )
        pairs = materialize(
            candidates.select("query_id", col("id").alias(id_column)).distinct()
        )
    return questions.join(floors, "query_id", "left"), pairs


def rescore(
    questions: DataFrame,
    candidates: DataFrame,
    vectors: DataFrame,
    n: int,
    decimals: int | None,
    conditions: FilterConditions | None = None,
) -> DataFrame:
    """Fetch the candidate vectors from `prune_vectors` and rank them by exact score."""
    ids = Keys.of(candidates.select(vectors.columns[0]))
    fetched = ids.select(_select_vector_format(vectors, "embedding", conditions))
    return knn_join(
        questions, fetched, n, scorer=InnerProductScorer(decimals, conditions)
    )


def pruned_knn_join(
    questions: DataFrame,
    vectors: DataFrame,
    n: int,
    decimals: int | None = None,
    conditions: FilterConditions | None = None,
) -> DataFrame:
    """Return the same rows as `knn_join` for vectors with an id, ``embedding`` and `BYTE_CODES`.

    Scores are rounded to `decimals` before comparison. The codes are scanned eagerly. In the worst
    case nothing is pruned and every vector is rescored.
    """
    pruned = prune_vectors(questions, vectors, n, decimals, conditions)
    return rescore(*pruned, vectors, n, decimals, conditions)
