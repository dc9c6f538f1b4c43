"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from townvoice.llm.arrays import random_keys, splitmix64
from townvoice.llm.rows import (
    join_source_rows,
    doc_id_sort_key,
    row_fingerprint,
    with_prefix_sums,
)
from townvoice.sources import files
from townvoice.sources.workspace import materialize


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``range(size)`` that needs no lookup table.

    A Feistel network permutes all integers of an even bit width. Cycle walking (Black and Rogaway,
    2002) reapplies it to any result of `size` or more until it is in range, which takes fewer than
    four steps on average.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        keys = random_keys(self.seed, self.rounds)
        return self._walk(row_numbers, lambda values: self._network(values, keys))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        keys = random_keys(self.seed, self.rounds)[::-1]
        return self._walk(positions, lambda values: self._network(values, keys))

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(
        self, numbers: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    Rows are numbered by ``doc_id`` (nulls last) and then by content fingerprint. Row `n` gets
    ``slot, shard = divmod(FeistelPermutation(num_rows, seed).forward(n), num_shards)``, so shard
    sizes differ by at most one row and the result is independent of the input partitioning.
    Duplicate rows each get their own independent position.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keys = materialize(
        docs.select(
            doc_id_sort_key().alias("id"), row_fingerprint(docs).alias("row_key")
        )
    )
    numbered = materialize(with_prefix_sums(keys, ["id", "row_key"], number=lit(1)))
    permutation = FeistelPermutation(keys.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    positions = numbered.select(
        "row_key", "number", permute("number").alias("position")
    )
    sharded_row = (
        col("row")
        .withField("shard", (col("position") % num_shards).cast("int"))
        .withField("slot", expr(f"position div {num_shards:d}"))
    )
    return (
        join_source_rows(positions, docs, "number")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as ``shard=<s>/block=<b>``.

    Block `b` holds the slots starting at ``b * rows_per_file``, in order. Blocks are written
    independently, so a shard is not bottlenecked on one task. If a ``block`` column already exists,
    the partition column is named ``block_``. Empty input produces a single schema-only file.
    """
    block_col = "block"
    while block_col in map(str.lower, sharded.columns):
        block_col += "_"
    blocks = sharded.withColumn(block_col, expr(f"slot div {rows_per_file:d}"))
    sorted_blocks = blocks.repartition("shard", block_col).sortWithinPartitions(
        "shard", block_col, "slot"
    )
    sorted_blocks.write.partitionBy("shard", block_col).parquet(path)
    if not files.names(sharded.sparkSession, path, "shard=*"):
        blocks.limit(0).write.parquet(path, "append")
