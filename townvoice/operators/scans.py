"""Compare a table of queries with every corpus row without a row-level cross join.

A *kernel* takes a set of queries and a stream of corpus batches, compares them as matrices, and
emits only the relevant results. Each (query, corpus row) pair is processed in exactly one kernel
call; the caller merges the partial results with a regular aggregate or window.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townvoice.operators.distribution import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    estimated_bytes,
    coalesce_to_long_tasks,
    lookup_join,
    task_count,
)
from townvoice.sources.workspace import materialize

Kernel = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.Table]]

BROADCAST_QUESTIONS_SETTING = "spark.townvoice.maxBroadcastQuestions"
MAX_BROADCAST_QUESTIONS = 20_000
MAX_BROADCAST_BYTES = 64 << 20

# A query's optional ``depth`` is the number of results a kernel buffers for it. This limits the
# total depth of the queries in one kernel call.
MAX_HELD_RESULTS = 2_000_000
MIN_QUESTIONS_PER_CALL = 32

# A tile pairs a query block with a corpus block. Larger blocks mean less replication, so each side
# is split into small blocks only until there are enough to keep the cores busy.
MIN_BLOCK_ROWS = 1024
MAX_BLOCK_ROWS = 32_768
TARGET_BLOCK_COUNT = 6

# Tiles vary in size, so schedule more tasks than cores to balance the load.
_TILE_WAVES = 3
_BATCH_ROWS = 4096
# Conservative estimate of the ratio of in-memory size to on-disk size.
_COMPRESSION_RATIO = 32
_SIDES = ("asked", "offered")


def _get_question_slices(questions: pa.Table) -> list[slice]:
    """Split the queries into slices that each fit in one kernel call."""
    if "depth" not in questions.column_names:
        return [slice(None)]
    depths = (
        questions["depth"]
        .to_numpy()
        .clip(0, MAX_HELD_RESULTS // MIN_QUESTIONS_PER_CALL)
    )
    starts = np.flatnonzero(np.diff(depths.cumsum() // MAX_HELD_RESULTS)) + 1
    return [slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(depths)])]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches of bounded length, since a kernel holds several matrices per batch."""
    for batch in batches:
        yield from (
            batch[i : i + _BATCH_ROWS] for i in range(0, len(batch), _BATCH_ROWS)
        )
        # Otherwise a long-running task's worker retains the memory pages from every earlier sort.
        pa.default_memory_pool().release_unused()


def _collect_if_broadcastable(rows: DataFrame, count: int) -> pa.Table | None:
    """Collect up to `count` rows, or None if too large to broadcast (sized in a task if unsure)."""

    def measure_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"bytes": [sum(batch.nbytes for batch in batches)]})

    if estimated_bytes(rows) * _COMPRESSION_RATIO > MAX_BROADCAST_BYTES:
        sizes = rows.limit(count).mapInArrow(measure_bytes, "bytes long").collect()
        if sum(size for (size,) in sizes) > MAX_BROADCAST_BYTES:
            return None
    return rows.limit(count).toArrow()


def scan_corpus(
    questions: DataFrame, corpus: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Run `kernel` over every (query, corpus row) pair. Each side's first column must be its id.

    Queries within the broadcast limits are broadcast, so the corpus is scanned without a shuffle.
    Larger query sets fall back to a tiled scan.
    """
    spark = questions.sparkSession
    limit = int(
        spark.conf.get(BROADCAST_QUESTIONS_SETTING, str(MAX_BROADCAST_QUESTIONS))
    )
    head = _collect_if_broadcastable(questions, limit + 1)
    if head is None or head.num_rows > limit or head.nbytes > MAX_BROADCAST_BYTES:
        return scan_corpus_tiled(questions, corpus, kernel, schema)

    queries_bc = spark.sparkContext.broadcast(head.combine_chunks())
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(
        query_slice: slice, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in kernel(queries_bc.value[query_slice], _split_batches(batches)):
            yield from result.cast(arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    coalesced = coalesce_to_long_tasks(corpus if head.num_rows else corpus.limit(0))
    passes = [
        coalesced.mapInArrow(partial(run_kernel, query_slice), schema)
        for query_slice in _get_question_slices(head)
    ]
    return reduce(DataFrame.union, passes)


def scan_corpus_tiled(
    questions: DataFrame,
    corpus: DataFrame,
    kernel: Kernel,
    schema: StructType,
    within: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Like `scan_corpus`, for inputs of any size. Only rows with equal `within` keys are compared.

    A large group is split into blocks on both sides, with one kernel call per pair of blocks, so
    no task holds a whole group. Small groups stay in one tile and are not replicated. If there are
    enough groups to keep all cores busy, set `block_rows` to leave sides up to that size unsplit.
    """
    arrow_schema = to_arrow_schema(schema)

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_block, corpus_block in _iter_tiles(batches):
            for query_slice in _get_question_slices(query_block):
                for result in kernel(
                    query_block[query_slice], iter(corpus_block.to_batches(_BATCH_ROWS))
                ):
                    yield from result.cast(arrow_schema).to_batches()

    def tag_side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            to_json(struct(*within)).alias("group"),
            xxhash64(rows.columns[0]).alias("id_hash"),
            lit(name).alias("side"),
            struct(*rows.columns).alias(name),
        )

    def explode_block_ids(side: str) -> Column:
        """Hash each row to one block of its own side and replicate it to every block of the other."""
        num_blocks = ifnull(f"{side}_blocks", lit(1))
        own_block = when(col("side") == side, array(pmod("id_hash", num_blocks)))
        return explode(own_block.otherwise(sequence(lit(0), num_blocks - 1)))

    query_side = tag_side(questions, "asked")
    corpus_side = tag_side(corpus, "offered")
    sides = query_side.unionByName(corpus_side, allowMissingColumns=True)
    # Fix the partition count, since AQE would size partitions by bytes rather than compute cost.
    num_partitions = _TILE_WAVES * max(task_count(questions), task_count(corpus))
    return (
        _with_block_counts(sides, not within, block_rows)
        .withColumn("row", explode_block_ids("asked"))
        .withColumn("column", explode_block_ids("offered"))
        .select(concat_ws(" ", "row", "column", "group").alias("tile"), *_SIDES)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions(xxhash64("tile"), "tile")
        .mapInArrow(run_kernel, schema)
    )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Yield the queries and corpus rows of each tile that has both. Input must be sorted by tile.

    Most tiles are tiny, and a ``cogroup`` would add milliseconds of overhead to each one.
    """
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["tile"]).run_ends.to_pylist()]
        )
    )
    for _, tile_chunks in groupby(chunks, key=lambda chunk: chunk["tile"][0].as_py()):
        tile = pa.concat_batches(list(tile_chunks))
        if all(tile[side].null_count < tile.num_rows for side in _SIDES):
            yield [
                pa.Table.from_struct_array(tile[side].drop_null()) for side in _SIDES
            ]


def _block_count(side: str, block_rows: int | None) -> Column:
    row_count = count_if(col("side") == side)
    if block_rows:
        return greatest(ceil(row_count / block_rows), lit(1))
    small_blocks = least(ceil(row_count / MIN_BLOCK_ROWS), lit(TARGET_BLOCK_COUNT))
    return greatest(ceil(row_count / MAX_BLOCK_ROWS), small_blocks, lit(1))


def _with_block_counts(
    sides: DataFrame, is_single_group: bool, block_rows: int | None
) -> DataFrame:
    """Add the block count for each side of a row's group; null means a single block."""
    count_exprs = [
        _block_count(side, block_rows).alias(f"{side}_blocks") for side in _SIDES
    ]
    if is_single_group:
        block_counts = sides.agg(*count_exprs).first().asDict()
        return sides.withColumns(
            {name: lit(blocks) for name, blocks in block_counts.items()}
        )
    num_tiles = col("asked_blocks") * col("offered_blocks")
    split_groups = materialize(
        sides.groupBy("group").agg(*count_exprs).where(num_tiles > 1)
    )
    if (count := split_groups.count()) > MAX_BROADCAST_ROWS:
        return lookup_join(sides, split_groups, ["group"], "id_hash")
    return sides.join(broadcast_if_small(split_groups, count), "group", "left")
