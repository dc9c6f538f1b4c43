"""Incremental cell index maintenance: assign vectors, split and summarize cells without a rebuild.

Entries have an id column first, an ``embedding`` and a ``cell``. Cells created together share a
``block`` (the high bits of their ids) and are stored contiguously in files.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from townvoice.functions.matrices import to_matrix, to_packed
from townvoice.functions.shortlists import ScoreBlock
from townvoice.operators.cell_index import BLOCK_ROWS, CELL_BITS, cluster_into_cells
from townvoice.operators.distribution import lookup_join, task_count
from townvoice.operators.similarity import InnerProductScorer, knn_join
from townvoice.sources.workspace import materialize


def _block_id() -> Column:
    return shiftright("cell", CELL_BITS).alias("block")


def _power_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``sums`` of weights, weighted vectors and weighted squares per batch and ``group``."""
    for batch in filter(len, batches):
        points, weights = to_matrix(batch["embedding"]), batch["weight"].to_numpy()
        order = np.argsort(batch["group"].to_numpy(), kind="stable")
        groups, starts = np.unique(batch["group"].to_numpy()[order], return_index=True)
        grouped = (
            (weights[idx, None], points[idx]) for idx in np.split(order, starts[1:])
        )
        sums = [np.hstack([w, w * x, w * x**2]).sum(axis=0) for w, x in grouped]
        yield pa.record_batch({"group": groups, "sums": to_packed(np.array(sums))})


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sums sorted by ``group`` into a weight and per-dimension mean and standard deviation."""

    def compute_stats(groups: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        means, mean_squares = np.hsplit(sums[:, 1:] / sums[:, :1], 2)
        stats = (means, np.sqrt(np.maximum(mean_squares - means**2, 0)))
        centre, spread = (to_packed(matrix.astype(np.float32)) for matrix in stats)
        size = sums[:, 0].astype(np.int64)
        return pa.record_batch(
            {"group": groups, "size": size, "centre": centre, "spread": spread}
        )

    pending = None
    for batch in filter(len, batches):
        groups, partial_sums = batch["group"].to_numpy(), to_matrix(
            batch["sums"], np.float64
        )
        if pending:
            groups, partial_sums = np.append(pending[0], groups), np.vstack(
                [pending[1], partial_sums]
            )
        groups, starts = np.unique(groups, return_index=True)
        sums = np.array(
            [segment.sum(axis=0) for segment in np.split(partial_sums, starts[1:])]
        )
        pending = groups[-1:], sums[-1:]
        if len(groups) > 1:
            yield compute_stats(groups[:-1], sums[:-1])
    if pending:
        yield compute_stats(*pending)


def _summarize(rows: DataFrame, name: str) -> DataFrame:
    """Compute per-group statistics, pre-aggregating map-side as a group's rows are contiguous."""
    renamed = rows.toDF("group", "embedding", "weight")
    partial_sums = renamed.mapInArrow(_power_sums, "group long, sums binary")
    by_group = partial_sums.repartition(task_count(rows), "group")
    schema = "group long, size long, centre binary, spread binary"
    stats = by_group.sortWithinPartitions("group").mapInArrow(_moments, schema)
    return stats.withColumnRenamed("group", name)


def summarize_cells(entries: DataFrame) -> DataFrame:
    """Return one row per ``cell`` with its ``size``, ``centre``, ``spread`` and ``block``.

    The spread is the per-dimension standard deviation. Search uses it to find cells that may hold a
    vector scoring far above the cell mean, which is common for short queries against long texts.
    """
    cells = _summarize(entries.selectExpr("cell", "embedding", "1L"), "cell")
    return cells.select("*", _block_id())


def summarize_blocks(cells: DataFrame) -> DataFrame:
    """Return one row per ``block`` with the ``centre`` of all its vectors."""
    return _summarize(cells.select("block", "centre", "size"), "block").select(
        "block", "centre"
    )


def _proximity_scores(
    questions: pa.Table, centres: pa.RecordBatch
) -> Iterator[ScoreBlock]:
    """Score centroids so that a smaller Euclidean distance gives a higher score."""
    half_squared_norms = (to_matrix(centres["embedding"]) ** 2).sum(axis=1) / 2
    for block in InnerProductScorer()(questions, centres):
        yield block._replace(scores=block.scores - half_squared_norms)


def assign_to_nearest_cells(
    vectors: DataFrame, blocks: DataFrame, cells: DataFrame
) -> DataFrame:
    """Assign each stored vector to the nearest ``cell`` in its nearest block.

    If the block has no cells left, or the index has no blocks, the vectors start a new cell.
    """
    id_column = vectors.columns[0]

    def with_nearest(
        rows: DataFrame, centres: DataFrame, name: str, *within: str
    ) -> DataFrame:
        queries = rows.select(col(id_column).alias("query_id"), "embedding", *within)
        candidates = centres.select(name, col("centre").alias("embedding"), *within)
        nearest = knn_join(
            queries, candidates, 1, scorer=_proximity_scores, within=within
        )
        return rows.join(
            nearest["query_id", name].toDF(id_column, name), id_column, "left"
        )

    assigned = materialize(with_nearest(vectors, blocks, "block").fillna({"block": 0}))
    candidate_cells = cells.join(
        assigned.select("block").distinct(), "block", "left_semi"
    )
    cell = coalesce("cell", shiftleft("block", CELL_BITS))
    return (
        with_nearest(assigned, candidate_cells, "cell", "block")
        .withColumn("cell", cell)
        .drop("block")
    )


def split_cells(members: DataFrame, sizes: DataFrame, cell_size: int) -> DataFrame:
    """Split cells, given all their `members`, into cells of about `cell_size` in the same block.

    `sizes` holds the ``size`` of each ``cell``. Heavily skewed cells are salted across several
    tasks. New cell ids are derived from a hash, so tasks need no coordination; if two ids collide,
    their members simply form one cell.
    """
    schema = members.schema
    row_hash = xxhash64(members.columns[0], "cell")

    def split_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        order, is_first, _ = cluster_into_cells(
            to_matrix(shard["embedding"]), cell_size
        )
        shard = shard.take(order)
        local_ids = shard["draw"].to_numpy()[is_first] % (1 << CELL_BITS)
        cell_ids = (
            shard["cell"].to_numpy() >> CELL_BITS << CELL_BITS
            | local_ids[np.cumsum(is_first) - 1]
        )
        reassigned = shard.drop_columns("cell").append_column(
            "cell", pa.array(cell_ids)
        )
        return reassigned.select(schema.names)

    with_sizes = lookup_join(
        members.withColumn("draw", row_hash), sizes, ["cell"], "draw"
    )
    salted = with_sizes.withColumn(
        "share", pmod(F.hash("draw"), ceil(col("size") / BLOCK_ROWS))
    )
    return salted.groupBy("cell", "share").applyInArrow(split_shard, schema)
