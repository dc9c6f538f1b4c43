"""Approximate nearest neighbour search: each query probes only a few k-means cells.

The index has two levels of centroids. Region centroids are trained on all vectors and are few
enough to broadcast. Each region is then split into cells of bounded size by separate tasks. Cell
centroids are stored in a regular table, so their number is unbounded, and each query is scored
against all of them.

Cells are probed in order of centroid score until they provide enough candidates. Only vectors that
match the query's filters count towards this budget, so highly selective filters are searched
exhaustively and every result list is filled. Scores are always exact.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from townvoice.functions.matrices import (
    split_into_blocks,
    inner_products,
    to_matrix,
    to_packed,
)
from townvoice.functions.vectors import is_zero_vector
from townvoice.operators.clustering import (
    MAX_CELLS,
    assign_cells,
    cached_points,
    initial_centres,
    kmeans,
    local_kmeans,
)
from townvoice.operators.distribution import broadcast_if_small, task_count, task_slots
from townvoice.operators.scans import scan_corpus
from townvoice.operators.similarity import (
    FilterConditions,
    InnerProductScorer,
    get_nullable_fields,
    knn_join,
    neighbor_join,
)
from townvoice.sources.layouts import Keys
from townvoice.sources.workspace import materialize

TRAINING_PASSES = 2
LOCAL_PASSES = 4
# Cap on the mean cell size. A single cell holds at most twice this many vectors.
MAX_MEAN_CELL_ROWS = 1024
# Larger regions are split across several tasks, each of which clusters its own block into cells.
BLOCK_ROWS = 32_768
# A cell with a ``spread`` is ranked by its mean score plus this many standard deviations.
SPREAD_WEIGHT = 3.0
# Low bits of a cell id. The remaining high bits hold its block id.
CELL_BITS = 24
# Number of vectors sampled to measure neighbour recall.
NEIGHBOR_PROBES = 256
# Regions are grouped (the ``district`` column), and a vector is shuffled once per group it probes.
# One tile holds this many candidate cells, or this many member vectors to score.
REGION_GROUP_CELLS = 4096
REGION_GROUP_MEMBERS = 16_384

_ROUTES_SCHEMA = "cell long, score double, passing long, wanted long"


@dataclass(frozen=True)
class SearchBudget:
    """The minimum number of candidates to score per query. More improves recall but costs more.

    The budget is the larger of `per_root` times the index size raised to `power`, and the fraction
    `share` of the index size. A share of 1 gives exact results.
    """

    share: float = 0.0
    per_root: float = 100
    power: float = 1 / 3

    def candidates(self, size: int) -> int:
        """Return the candidate budget for an index of `size` vectors."""
        return math.ceil(max(self.share * size, self.per_root * size**self.power))


@dataclass(frozen=True)
class CellIndex:
    """A vector index whose `entries` have an id column first, a ``cell`` and any filter columns.

    `cells` is the output of `describe_cells` at indexing time, and `size` is the entry count.
    `effort` is the default search budget.
    """

    entries: DataFrame
    cells: DataFrame
    size: int
    effort: SearchBudget = SearchBudget()


def _target_cell_rows(size: int) -> int:
    return min(MAX_MEAN_CELL_ROWS, max(1, round(2 * math.cbrt(size))))


def region_count(
    size: int, coarseness: float = 8, max_regions: int | None = None
) -> int:
    """Return ``ceil(sqrt(size) / coarseness)``, capped so that the centroids can be broadcast.

    Regions only decide which vectors are clustered together, and large ones are split into blocks.
    """
    return min(math.ceil(math.sqrt(size) / coarseness), max_regions or MAX_CELLS)


def cluster_into_cells(
    points: np.ndarray, cell_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster locally; return the sort order by cell, a mask of cell starts and the centroids."""
    num_cells = math.ceil(len(points) / cell_size)
    centres, labels = local_kmeans(points.astype(np.float32), num_cells, LOCAL_PASSES)
    order = np.argsort(labels, kind="stable")
    labels = labels[order]
    # K-means can't separate duplicate vectors, so split large clusters into cells sharing a centroid.
    is_first = (np.arange(len(order)) - np.searchsorted(labels, labels)) % (
        2 * cell_size
    ) == 0
    return order, is_first, centres[labels[is_first]]


def _split_block(block: pa.Table, cell_size: int) -> pa.Table:
    """Assign each row a ``cell``, and set ``centre`` on the first row of each cell."""
    block = block.sort_by("draw")
    order, is_first, centres = cluster_into_cells(
        to_matrix(block["embedding"]), cell_size
    )
    cell_ids = block["block"][0].as_py() << CELL_BITS | np.cumsum(is_first)
    centre = to_packed(centres).take(pa.array(np.cumsum(is_first) - 1, mask=~is_first))
    clustered = block.take(order).drop_columns(["draw", "block"])
    return clustered.append_column("cell", pa.array(cell_ids)).append_column(
        "centre", centre
    )


def cluster_vectors(
    points: DataFrame, num_regions: int, cell_size: int | None = None
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Cluster `cached_points`; return the region centroids, region sizes and clustered points.

    Each point gets a ``region`` and ``cell``, and one point per cell also carries its ``centre``.
    A cell's rows are contiguous, and cells hold `cell_size` points on average.
    """
    id_hash = xxhash64(points.columns[0])
    seeds = initial_centres(points, id_hash, num_regions).astype(np.float32)
    centres = kmeans(points, seeds, TRAINING_PASSES)
    assigned = (
        assign_cells(points, centres)
        .drop("similarity")
        .withColumnRenamed("cell", "region")
    )
    sizes = np.zeros(len(centres), np.int64)
    for region, size in assigned.groupBy("region").count().collect():
        sizes[region] = size

    block_counts = np.maximum(-(-sizes // BLOCK_ROWS), 1)
    first_block, num_blocks = (
        expr(f"get(cast(array({', '.join(map(str, values))}) AS array<long>), region)")
        for values in (np.cumsum(block_counts) - block_counts, block_counts)
    )
    schema = StructType(
        [*assigned.schema, *StructType.fromDDL("cell long, centre binary")]
    )
    cell_size = cell_size or _target_cell_rows(sizes.sum())
    clustered = (
        assigned.withColumns(
            {"draw": id_hash, "block": first_block + pmod(id_hash, num_blocks)}
        )
        .repartition(task_count(points), "block")
        .groupBy("block")
        .applyInArrow(lambda block: _split_block(block, cell_size), schema)
    )
    return centres, sizes, clustered


def describe_cells(clustered: DataFrame) -> DataFrame:
    """Return one row per ``cell`` with its ``region``, ``centre``, ``size`` and ``kinds``.

    ``kinds`` lists each distinct combination of filter column values with its ``count``.
    """
    filter_columns = clustered.drop("embedding", "region", "cell", "centre").columns[1:]
    value_counts = clustered.groupBy("cell", "region", *filter_columns).agg(
        F.count("*").alias("count"), F.max("centre").alias("centre")
    )
    return value_counts.groupBy("cell", "region").agg(
        F.max("centre").alias("centre"),
        F.sum("count").alias("size"),
        collect_list(struct(*filter_columns, "count")).alias("kinds"),
    )


def score_cells(
    conditions: FilterConditions, asked: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of cell ids, query indices, and each pair's score and filter match count."""
    embeddings = to_matrix(asked["embedding"])
    for batch in batches:
        value_counts = pa.RecordBatch.from_struct_array(batch["kinds"].flatten())
        starts = (
            batch["kinds"].offsets.to_numpy()[:-1] - batch["kinds"].offsets[0].as_py()
        )
        filter_mask = conditions.mask(asked, value_counts)
        centres = to_matrix(batch["centre"])
        variances = (
            to_matrix(batch["spread"]) ** 2 if "spread" in batch.column_names else None
        )
        rows = np.arange(len(value_counts))
        counts = value_counts["count"].to_numpy().astype(np.int32)
        step = max(1, (1 << 22) // len(value_counts))
        for query_indices in np.split(
            np.arange(len(asked)), range(step, len(asked), step)
        ):
            match_counts = np.add.reduceat(
                filter_mask(query_indices, rows) * counts, starts, axis=1
            )
            scores = inner_products(embeddings[query_indices], centres)
            if variances is not None:
                scores += SPREAD_WEIGHT * np.sqrt(
                    inner_products(embeddings[query_indices] ** 2, variances)
                )
            yield batch["cell"].to_numpy(), query_indices, scores, match_counts


def _candidate_cells(
    conditions: FilterConditions, asked: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield the cells each query would probe, considering each batch of cells on its own."""
    budgets = asked["wanted"].to_numpy()
    for cells, query_indices, scores, match_counts in score_cells(
        conditions, asked, batches
    ):
        order = np.lexsort([np.broadcast_to(cells, scores.shape), -scores])
        sorted_counts = np.take_along_axis(match_counts, order, axis=1)
        preceding_counts = sorted_counts.cumsum(axis=1) - sorted_counts
        i, ranks = np.nonzero(
            (preceding_counts < budgets[query_indices, None]) & (sorted_counts > 0)
        )
        j = order[i, ranks]
        columns = [
            cells[j],
            scores[i, j],
            match_counts[i, j],
            budgets[query_indices[i]],
        ]
        names = ["query_id", "cell", "score", "passing", "wanted"]
        yield pa.table([asked["query_id"].take(query_indices[i]), *columns], names)


def _select_cells_within_budget(candidates: DataFrame) -> DataFrame:
    """Select each query's top cells until the running total of ``passing`` reaches ``wanted``."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "cell")
    preceding_count = F.sum("passing").over(score_window) - col("passing")
    return (
        candidates.withColumn("before", preceding_count)
        .filter("before < wanted")
        .select("query_id", "cell")
    )


def plan_cell_probes(
    questions: DataFrame,
    index: CellIndex,
    conditions: FilterConditions,
    effort: SearchBudget,
) -> DataFrame:
    """Return each ``cell`` to probe per query, given its ``depth``, without reading any entries."""
    budget = greatest("depth", lit(effort.candidates(index.size))).cast("long")
    schema = StructType(
        [
            *get_nullable_fields(questions, "query_id"),
            *StructType.fromDDL(_ROUTES_SCHEMA),
        ]
    )
    queries = questions.withColumn("wanted", budget)
    cells = index.cells.drop("region", "size")
    return _select_cells_within_budget(
        scan_corpus(queries, cells, partial(_candidate_cells, conditions), schema)
    )


def _pair_by_probed_cell(
    questions: pa.Table, batch: pa.RecordBatch, level: str = "cell"
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair the rows of each cell (or region) in the batch with the queries that probe it."""
    cells = batch[level].to_numpy()
    probe_lists = questions[f"{level}s"].combine_chunks()
    query_indices, probed = (
        pc.list_parent_indices(probe_lists).to_numpy(),
        probe_lists.flatten().to_numpy(),
    )
    in_batch = np.isin(probed, cells)
    query_indices, probed = query_indices[in_batch], probed[in_batch]
    for cell in np.unique(probed):
        rows = np.flatnonzero(cells == cell)
        yield from (
            (block, rows) for block in split_into_blocks(query_indices[probed == cell])
        )


def search_cells(
    questions: DataFrame,
    index: CellIndex,
    n: int,
    conditions: FilterConditions | None = None,
    effort: SearchBudget | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Approximate `knn_join` by scoring only the probed cells, returning as many rows."""
    if "depth" not in questions.columns:
        questions = questions.withColumn("depth", lit(n))
    probes = plan_cell_probes(
        questions, index, conditions or FilterConditions(), effort or index.effort
    )
    probe_lists = probes.groupBy("query_id").agg(collect_list("cell").alias("cells"))
    routed_queries = materialize(questions.join(probe_lists, "query_id"))
    entries = Keys.of(routed_queries.select(explode("cells").alias("cell"))).select(
        index.entries
    )
    scorer = InnerProductScorer(decimals, conditions, _pair_by_probed_cell)
    return knn_join(routed_queries, entries, n, scorer=scorer)


def _region_group(sizes: np.ndarray, count: int, region: Column) -> Column:
    """Map a region to one of `count` contiguous groups, roughly balanced by region `sizes`."""
    group_ids = (np.cumsum(sizes) - sizes) * count // max(sizes.sum(), 1)
    return get(
        expr(f"cast(array({', '.join(map(str, group_ids))}) AS array<int>)"), region
    )


def _region_group_count(rows: float, tile_rows: int) -> int:
    """Return a group count with headroom, so most groups of whole regions fit in one tile."""
    return math.ceil(1.25 * rows / tile_rows)


def _neighbor_routes(
    centres: Broadcast,
    sizes: np.ndarray,
    cells: DataFrame,
    n: int,
    asking: DataFrame,
    visits: int,
) -> DataFrame:
    """Return each ``cell`` to probe per query vector, given the region `centres` and `sizes`."""
    num_vectors = int(sizes.sum())
    region_budget = max(n + 1, visits * num_vectors / max(len(sizes), 1))

    def select_regions(points: np.ndarray) -> Iterator[np.ndarray]:
        for order in np.argsort(-inner_products(points, centres.value), kind="stable"):
            probed = order[: np.searchsorted(sizes[order].cumsum(), region_budget) + 1]
            yield probed[sizes[probed] > 0].astype(np.int32)

    @arrow_udf("array<int>")
    def plan_region_probes(embeddings: pa.Array) -> pa.Array:
        blocks = split_into_blocks(to_matrix(embeddings))
        return pa.array(
            [regions for block in blocks for regions in select_regions(block)]
        )

    num_groups = _region_group_count(
        num_vectors / _target_cell_rows(num_vectors) + len(sizes), REGION_GROUP_CELLS
    )

    def get_group_id(region: Column) -> Column:
        return _region_group(sizes, num_groups, region)

    routed_queries = (
        asking.withColumn("regions", plan_region_probes("embedding"))
        .withColumn(
            "district", explode(array_distinct(transform("regions", get_group_id)))
        )
        .withColumn(
            "regions", F.filter("regions", lambda r: get_group_id(r) == col("district"))
        )
    )
    candidates = knn_join(
        routed_queries,
        cells.withColumn("district", get_group_id(col("region"))),
        max(n + 1, 3 * visits),
        scorer=InnerProductScorer(
            pairing=partial(_pair_by_probed_cell, level="region")
        ),
        within=["district"],
        carry=["passing"],
        block_rows=REGION_GROUP_CELLS,
    )
    budget = lit(max(n + 1, visits * _target_cell_rows(num_vectors)))
    return _select_cells_within_budget(candidates.withColumn("wanted", budget))


def _tune_nprobe(
    plan_probes: Callable[[DataFrame, int], DataFrame],
    members: DataFrame,
    n: int,
    visits: int,
    recall: float,
) -> int:
    """Double `visits` until a sample of queries reaches the target `recall`."""
    id_column = members.columns[0]
    sample = members.orderBy(xxhash64(lit("probe"), id_column)).limit(NEIGHBOR_PROBES)
    queries = materialize(sample.select(col(id_column).alias("query_id"), "embedding"))
    non_self_scorer = InnerProductScorer(
        conditions=FilterConditions(different=(id_column,))
    )
    queries_with_id = queries.withColumn(id_column, col("query_id"))
    ground_truth = materialize(
        knn_join(queries_with_id, members, n, scorer=non_self_scorer, carry=["cell"])
    )
    min_hits = recall * ground_truth.count()
    while (
        ground_truth.join(
            plan_probes(queries, visits), ["query_id", "cell"], "left_semi"
        ).count()
        < min_hits
    ):
        visits *= 2
    return visits


def approximate_neighbors(
    vectors: DataFrame,
    n: int = 10,
    visits: int = 8,
    max_regions: int = MAX_CELLS,
    recall: float = 0.9,
) -> DataFrame:
    """Find `n` approximate nearest neighbours of each non-zero vector without comparing all pairs.

    Each vector probes its top regions, selects the top cells within them, and is scored against
    their members. At each level, it probes enough to cover `visits` times the mean size. `visits`
    is doubled until a sample of `NEIGHBOR_PROBES` vectors reaches `recall` against exact search,
    so poorly clustered data costs time rather than quality. A recall of 0 skips this tuning.

    Region centroids are broadcast, so they are capped at `max_regions`; the default cap is reached
    at 268 million vectors. Beyond that, regions grow and cell selection takes superlinear time.
    No vector is dropped at any scale. Use `neighbor_join` for exact results.
    """
    if visits < 1 or not 0 <= recall <= 1:
        raise ValueError("it takes at least one visit, and a recall between 0 and 1")
    id_column = vectors.columns[0]
    with cached_points(
        vectors.filter(~is_zero_vector()).select(id_column, "embedding")
    ) as points:
        centres, sizes, clustered = cluster_vectors(
            points, region_count(points.count(), 2, max_regions)
        )
        clustered = materialize(clustered)
    columns = ["cell", "region", "centre AS embedding", "size AS passing"]
    cells = materialize(describe_cells(clustered).selectExpr(columns))
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)
    plan_probes = partial(_neighbor_routes, broadcast_centres, sizes, cells, n)

    members = clustered.select(id_column, "embedding", "cell")
    if recall:
        visits = _tune_nprobe(plan_probes, members, n, visits, recall)
    queries = members.select(col(id_column).alias("query_id"), "embedding")
    slots = task_slots(vectors.sparkSession)
    num_groups = max(slots, _region_group_count(sizes.sum(), REGION_GROUP_MEMBERS))
    group_id = _region_group(sizes, num_groups, col("region")).alias("district")
    probe_lists = materialize(
        plan_probes(queries, visits)
        .join(broadcast_if_small(cells.select("cell", group_id), cells.count()), "cell")
        .groupBy("query_id", "district")
        .agg(collect_list("cell").alias("cells"))
    )
    routed_queries = (
        queries.hint("merge")
        .join(probe_lists, "query_id")
        .withColumnRenamed("query_id", id_column)
    )
    corpus = clustered.select(*members.columns, group_id)
    return neighbor_join(
        routed_queries,
        corpus,
        n,
        ["district"],
        _pair_by_probed_cell,
        REGION_GROUP_MEMBERS,
    )
