"""K-means clustering with explicit initial centroids and a given number of iterations.

MLlib's k-means doesn't accept initial centroids from Python and computes one distance at a time.
Here each iteration is one matrix product per batch, and cell assignments are deterministic.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from townvoice.functions.matrices import split_into_blocks, to_lists, to_matrix
from townvoice.functions.vectors import pack
from townvoice.operators.distribution import repartition_large_splits, splits_of_at_most
from townvoice.operators.sums import sum_arrays
from townvoice.sources.workspace import cached

# Centroids are broadcast; at 384 doubles each, this many take 25 MB.
MAX_CELLS = 8192
POINT_SPLIT_BYTES = 16 << 20
# At 384 floats each, this many vectors take 200 MB.
MAX_TASK_POINTS = 131_072


@contextmanager
def cached_points(vectors: DataFrame) -> Iterator[DataFrame]:
    """Pack and cache the vectors for reuse across iterations.

    Vectors are several times larger in memory than on disk, so they are read in small splits and
    repartitioned when a large row group still produces an oversized split. More vectors then
    produce more cached blocks rather than larger ones.
    """
    packed = vectors.withColumn("embedding", pack("embedding"))
    with (
        splits_of_at_most(vectors.sparkSession, POINT_SPLIT_BYTES),
        cached(repartition_large_splits(packed, MAX_TASK_POINTS)) as points,
    ):
        yield points


def initial_centres(vectors: DataFrame, order: Column | str, count: int) -> np.ndarray:
    """Return the first `count` embeddings by `order` as initial centroids (none if empty)."""
    if count > MAX_CELLS:
        raise ValueError(f"at most {MAX_CELLS} cells are supported, not {count}")
    seeds = vectors.orderBy(order).limit(count).toArrow()["embedding"]
    return to_matrix(seeds) if len(seeds) else np.zeros((0, 0))


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, computed in the centroids' dtype."""
    offsets = (centres**2).sum(axis=1) / 2
    # Mask duplicate centroids so the first is always chosen, despite rounding in the matrix product.
    first_indices = {
        centre.tobytes(): cell for cell, centre in reversed(list(enumerate(centres)))
    }
    offsets[np.setdiff1d(np.arange(len(centres)), list(first_indices.values()))] = (
        np.inf
    )
    blocks = split_into_blocks(points.astype(centres.dtype, copy=False))
    return np.concatenate(
        [(block @ centres.T - offsets).argmax(axis=1) for block in blocks]
    )


def _sums_and_counts(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned points, followed by their count."""
    cells = _nearest_centres(points, centres)
    order = np.argsort(cells)
    nonempty, starts, counts = np.unique(
        cells[order], return_index=True, return_counts=True
    )
    totals = np.zeros((len(centres), centres.shape[1] + 1))
    totals[nonempty, :-1] = [
        cluster.sum(axis=0) for cluster in np.split(points[order], starts[1:])
    ]
    totals[nonempty, -1] = counts
    return totals


def _means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums / np.maximum(counts, 1), centres).astype(
        centres.dtype
    )


def _update_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _sums_and_counts(to_matrix(batch["embedding"]), broadcast_centres.value)

    shape = len(centres), centres.shape[1] + 1
    totals = sum_arrays(
        points.select("embedding"), aggregate_batch, shape, combine_splits=False
    )
    broadcast_centres.unpersist()
    return _means(totals, centres)


def local_kmeans(
    points: np.ndarray, count: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means locally, seeded with the first `count` points; return centroids and labels."""
    centres = points[:count]
    for _ in range(passes):
        centres = _means(_sums_and_counts(points, centres), centres)
    return centres, _nearest_centres(points, centres)


def kmeans(points: DataFrame, centres: np.ndarray, passes: int) -> np.ndarray:
    """Run up to `passes` iterations of Lloyd's algorithm. Empty cells keep their centroids."""
    for _ in range(passes if len(centres) else 0):
        centres, previous_centres = _update_centres(points, centres), centres
        if np.array_equal(centres, previous_centres):
            break
    return centres


def assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's nearest ``cell`` (lowest id on ties) and ``similarity`` to its centroid."""
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)

    @arrow_udf("cell int, similarity double")
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        points = to_matrix(embeddings)
        cells = _nearest_centres(points, broadcast_centres.value).astype(np.int32)
        similarity = (points * broadcast_centres.value[cells]).sum(axis=1)
        return pa.StructArray.from_arrays([cells, similarity], ["cell", "similarity"])

    return vectors.withColumn("located", find_nearest_cell("embedding")).select(
        *vectors.columns, "located.*"
    )


def centres_frame(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert centroids to a DataFrame of ``cell`` and ``centre`` for storage."""
    cells = np.arange(len(centres), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cell": cells, "centre": to_lists(centres)})
    ).coalesce(1)
