"""Competitor analysis by embedding similarity within a market and by geographic distance."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from townvoice.functions.listings import (
    has_coordinates,
    is_open,
    primary_category,
    town,
)
from townvoice.functions.vectors import is_zero_vector, pack
from townvoice.operators.components import connected_components
from townvoice.operators.distribution import lookup_join
from townvoice.operators.ranking import top_n
from townvoice.operators.scans import scan_corpus_tiled
from townvoice.operators.similarity import FilterConditions, neighbor_join, whole_batch
from townvoice.sources.workspace import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Larger cubes replicate fewer points to adjacent cubes; smaller ones compare fewer distant pairs.
_CUBE_EDGE_IN_RADII = 4


def _markets(businesses: DataFrame) -> DataFrame:
    return businesses.select("business_id", "state", town()).dropna()


def similar_businesses(
    businesses: DataFrame, vectors: DataFrame, n: int = 5
) -> DataFrame:
    """Return each business's exact `n` most similar businesses in the same state and city."""
    packed = vectors.filter(~is_zero_vector()).withColumn(
        "embedding", pack("embedding")
    )
    market_vectors = _markets(businesses).join(packed, "business_id")
    neighbors = neighbor_join(
        market_vectors, market_vectors, n, within=["state", "town"]
    )
    return neighbors.withColumnRenamed("neighbor_id", "similar_id")


def competitor_groups(
    businesses: DataFrame, vectors: DataFrame, n: int = 5
) -> DataFrame:
    """Group businesses into connected components of mutual `similar_businesses` links.

    ``group_id`` is the group's smallest business id. A business without links forms its own group.
    """
    pair_cols = ("business_id", "similar_id")
    mutual_edges = (
        similar_businesses(businesses, vectors, n)
        .groupBy(
            least(*pair_cols).alias("source"), greatest(*pair_cols).alias("target")
        )
        .count()
        .filter(col("count") == 2)
    )
    with_market = mutual_edges.join(
        _markets(businesses), col("source") == col("business_id")
    )
    edges = materialize(
        with_market.selectExpr("struct(state, town) AS region", "source", "target")
    )

    nodes = edges.select(explode(array("source", "target")).alias("node"))
    members = materialize(
        connected_components(edges).join(nodes.groupBy("node").count(), "node")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    grouped = lookup_join(members, groups, ["component"], "node")
    return businesses.join(grouped, col("business_id") == col("node"), "left").select(
        "business_id",
        coalesce("first", "business_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
        zeroifnull("count").cast("int").alias("links"),
    )


def _open_business_points(businesses: DataFrame) -> DataFrame:
    """Map open businesses to the unit sphere, avoiding edge cases at the poles and date line."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return businesses.filter(
        is_open() & has_coordinates() & (primary_category() != "")
    ).select(
        "business_id",
        primary_category(),
        "stars",
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    )


def _collapse_colocated_businesses(points: DataFrame) -> DataFrame:
    """Collapse businesses that differ only by id into at most two rows.

    ``weight`` is the number of businesses a row represents. Two rows are needed because the
    smallest id is the nearest competitor of the others, and its own nearest is the second smallest.
    """
    keyed = points.withColumn("site", struct("primary_category", "stars", *_AXES))
    top_two = top_n(keyed, ["site"], ["business_id"], 2).join(
        keyed.groupBy("site").count(), "site"
    )
    weight = when(col("rank") == 1, 1).otherwise(col("count") - 1)
    return top_two.select(*points.columns, weight.alias("weight"))


def _count_within_radius(
    reach: float, asked: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each query point's weighted counts within `reach` and nearest neighbor, per batch."""
    queries = {name: asked[name].to_numpy() for name in (*_AXES, "stars")}
    for unsorted_batch in batches:
        batch = unsorted_batch.sort_by("business_id")
        corpus = {name: batch[name].to_numpy(zero_copy_only=False) for name in queries}
        weights = batch["weight"].to_numpy().astype(np.float64)
        is_other = FilterConditions(different=("business_id",)).mask(asked, batch)
        for query_idx, corpus_idx in whole_batch(asked, batch):
            sq_dists = sum(
                (queries[axis][query_idx, None] - corpus[axis]) ** 2 for axis in _AXES
            )
            in_radius = sq_dists <= reach**2
            better_rated = in_radius & (
                corpus["stars"] > queries["stars"][query_idx, None]
            )
            sq_dists[~is_other(query_idx, corpus_idx)] = np.inf
            yield pa.table(
                {
                    "business_id": asked["business_id"].take(query_idx),
                    "near": in_radius @ weights,
                    "better": better_rated @ weights,
                    "chord": np.sqrt(sq_dists.min(axis=1)),
                    "nearest_id": batch["business_id"].take(sq_dists.argmin(axis=1)),
                }
            )


def nearby_competitors(businesses: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Summarize each open business's open, same-category competitors within `radius_km`.

    Returns the ``competitors`` and ``better_rated`` counts and the nearest competitor. Points are
    partitioned into a grid of cubes and compared only with candidates in range of their cube. Dense
    cubes are split into tiles, and tasks return partial counts rather than pairs.
    """
    max_chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    edge = _CUBE_EDGE_IN_RADII * max_chord
    points = _open_business_points(businesses)
    queries = points
    candidates = _collapse_colocated_businesses(points)
    for axis in _AXES:
        low, cube, high = (
            floor((col(axis) + d) / edge) for d in (-max_chord, 0, max_chord)
        )
        queries = queries.withColumn(f"cube_{axis}", cube)
        candidates = candidates.withColumn(f"cube_{axis}", explode(sequence(low, high)))

    schema_ddl = (
        "business_id string, near long, better long, chord double, nearest_id string"
    )
    keys = ["primary_category", *(f"cube_{axis}" for axis in _AXES)]
    kernel = partial(_count_within_radius, max_chord)
    counts = scan_corpus_tiled(
        queries, candidates, kernel, StructType.fromDDL(schema_ddl), keys
    )
    nearest = F.min(when(col("chord") <= max_chord, struct("chord", "nearest_id")))
    return counts.groupBy("business_id").agg(
        (F.sum("near") - 1).alias("competitors"),
        F.sum("better").alias("better_rated"),
        nearest["nearest_id"].alias("nearest_id"),
        (2 * EARTH_RADIUS_KM * asin(nearest["chord"] / 2)).alias("nearest_km"),
    )
