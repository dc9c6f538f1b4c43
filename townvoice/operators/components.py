"""Connected components of a graph partitioned by region, with no cross-region edges."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    md5,
    when,
    xxhash64,
)

from townvoice.functions.matrices import dense_ranks
from townvoice.operators.distribution import lookup_join, task_slots
from townvoice.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component within one partition."""
    edges = list(batches)
    if not edges:
        return
    endpoints = pa.chunked_array(
        [batch[side] for side in ("source", "target") for batch in edges]
    )
    nodes = pc.unique(endpoints).sort()
    sources, targets = np.split(dense_ranks(endpoints), 2)
    parent = np.arange(len(nodes))
    while (parent[sources] != parent[targets]).any():
        low, high = np.sort([parent[sources], parent[targets]], axis=0)
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "least": nodes.take(parent)})


def _hashed_node_label(node: Column | str, iteration: int) -> Column:
    return md5(concat(lit(f"{iteration}:"), node))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in `edges` (``region``, ``source``, ``target``) with its ``component``.

    A region with at most `edges_per_task` edges is solved by one task in the first iteration.
    Larger regions are split across tasks, each task contracts its local components, and the
    contracted graph feeds the next iteration. Randomized labels keep the iteration count
    logarithmic even for a long chain (Bögeholz, Brand and Todor, 2020). Giant components and
    hubs are hot keys in each iteration's joins and are salted. `edges` is read several times, so
    it should be materialized.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    labels = nodes.withColumn("component", _hashed_node_label("node", 0))
    edges = edges.withColumns(
        {side: _hashed_node_label(side, 0) for side in ("source", "target")}
    )
    region = xxhash64("region")

    for iteration in count(1):
        region_sizes = edges.groupBy(region.alias("region")).count()
        oversized = when(col("count") > edges_per_task, col("region"))
        total, large_regions = region_sizes.agg(
            F.sum("count"), collect_list(oversized)
        ).first()
        key = when(region.isin(large_regions), xxhash64("source", "target")).otherwise(
            region
        )
        num_tasks = max(
            task_slots(edges.sparkSession), math.ceil((total or 0) / edges_per_task)
        )
        fits_one_task = (total or 0) <= edges_per_task
        label_map = (
            (edges.coalesce(1) if fits_one_task else edges.repartition(num_tasks, key))
            .select("source", "target")
            .mapInArrow(_local_components, "node string, least string")
            .groupBy(col("node").alias("old"))
            .agg(_hashed_node_label(F.min("least"), iteration).alias("new"))
        )
        if not large_regions and iteration == 1:
            # Every node is still its own component, so this join cannot be skewed.
            joined = labels.join(label_map, col("component") == col("old"))
            return joined.select("node", col("new").alias("component"))
        if not large_regions:
            return _relabel_nodes(labels, "component", "node", label_map)
        label_map = materialize(label_map)
        labels = materialize(_relabel_nodes(labels, "component", "node", label_map))
        source_relabeled = materialize(
            _relabel_nodes(edges, "source", "target", label_map)
        )
        contracted = _relabel_nodes(source_relabeled, "target", "source", label_map)
        undirected = contracted.filter(col("source") != col("target")).withColumns(
            {
                "source": least("source", "target"),
                "target": greatest("source", "target"),
            }
        )
        edges = materialize(undirected.distinct())


def _relabel_nodes(
    df: DataFrame, column: str, salt_by: str, label_map: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df, label_map.withColumnRenamed("old", column), [column], salt_by
    )
    return joined.withColumn(column, coalesce("new", column)).select(df.columns)
