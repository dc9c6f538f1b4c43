"""Cluster Parquet files by key and use data skipping for key lookups.

There is no separate index: rows are range-partitioned and written with Bloom filters, keys are
pushed down as predicates, and the Parquet reader skips row groups and pages.
"""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from townvoice.operators.distribution import (
    broadcast_if_small,
    fits_in_one_split,
    task_count,
    task_slots,
)
from townvoice.sources.workspace import materialize

PUSHED_KEYS_SETTING = "spark.townvoice.maxPushedKeys"
MAX_PUSHED_KEYS = 10_000
MAX_BROADCAST_KEYS = 200_000

PAGES_PER_ROW_GROUP = 16

_MIN_WRITER_ROWS = 1024
# A lookup probes thousands of keys at once, so the per-key false positive rate must be very low.
_BLOOM_FILTER_FPP = 1e-6
_BLOOM_FILTER_BYTES_PER_ROW = 8
# Spark pushes down IN lists of up to ten values as equality predicates, enabling page skipping.
_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 20
# Number of 64-bit slots in the join's Bloom filter (`_sieve`). Each key sets three bits in one slot.
_SIEVE_SLOTS = 1 << 18


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet file layout that is range-partitioned and sorted by `order`.

    Each file holds about `file_groups` row groups of `group_rows` rows. The `probed` columns get
    Bloom filters, so readers can skip row groups even when the data is unsorted. The `bulky`
    columns are never filtered on and are written without statistics.
    """

    order: tuple[str, ...]
    probed: tuple[str, ...] = ()
    bulky: tuple[str, ...] = ()
    group_rows: int = 32_768
    file_groups: int = 32

    @property
    def options(self) -> dict[str, object]:
        """The Parquet writer options."""
        page_rows = max(self.group_rows // PAGES_PER_ROW_GROUP, 1)
        options = {
            "compression": "zstd",
            "parquet.block.row.count.limit": self.group_rows,
            "parquet.page.row.count.limit": page_rows,
            "parquet.page.size.row.check.min": min(page_rows, 100),
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": _BLOOM_FILTER_BYTES_PER_ROW
            * max(self.group_rows, 512),
        }
        for name in self.probed:
            options[f"parquet.bloom.filter.enabled#{name}"] = True
            options[f"parquet.bloom.filter.fpp#{name}"] = _BLOOM_FILTER_FPP
        for name in self.bulky:
            options[f"parquet.enable.dictionary#{name}"] = False
            options[f"parquet.column.statistics.enabled#{name}"] = False
        return options

    @property
    def file_rows(self) -> int:
        """The target number of rows per file."""
        return self.file_groups * self.group_rows

    def file_count(self, rows: int, num_writers: int = 1) -> int:
        """Return the file count for `rows` rows, at least one per writer with a full row group."""
        min_files = math.ceil(rows / self.file_rows)
        return max(
            min_files,
            min(num_writers, rows // max(self.group_rows, _MIN_WRITER_ROWS)),
            1,
        )

    def is_worth_keeping(self, rows: int, num_files: int) -> bool:
        """Return whether to copy existing rows in their current layout instead of repartitioning.

        This requires more than one full file of rows and an average of more than one row group per
        file. It also requires a Bloom filter on the leading sort column, because new rows go into
        separate files and lookups must find them there.
        """
        has_bloom_filter = any(name in self.probed for name in self.order[:1])
        num_row_groups = rows / max(self.group_rows, _MIN_WRITER_ROWS)
        return has_bloom_filter and num_row_groups > max(num_files, self.file_groups)

    def arrange(
        self, rows: DataFrame, count: int | None = None, split_ties: bool = True
    ) -> DataFrame:
        """Range-partition and sort rows, one partition per file. Pass `count` if materialized.

        Range partitioning samples the input first, so call this before adding expensive columns.
        If `split_ties` is false, rows with the same sort key stay in one partition.
        """
        if count is not None:
            partition_args = [self.file_count(count, task_slots(rows.sparkSession))]
        elif fits_in_one_split(rows):
            partition_args = [1]
        else:
            # Without an explicit partition count, AQE coalesces small partitions.
            num_tasks = task_count(rows)
            partition_args = (
                [num_tasks] if num_tasks > task_slots(rows.sparkSession) else []
            )
        if partition_args == [1]:
            return rows.coalesce(1).sortWithinPartitions(*self.order)
        if not split_ties:
            return rows.repartitionByRange(
                *partition_args, *self.order
            ).sortWithinPartitions(*self.order)
        # Use the input partition ID as a tiebreaker so that duplicate keys can span partitions.
        salted_df = rows.withColumn("_origin", spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(
            *partition_args, *self.order, "_origin"
        ).drop("_origin")
        return partitioned_df.sortWithinPartitions(*self.order)


def _to_sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    is_safe_to_quote = re.fullmatch(r"[\w .+/-]*", value)
    return f"'{value}'" if is_safe_to_quote else f"string(X'{value.encode().hex()}')"


def build_in_predicate(column: str, values: Iterable[str | int | None]) -> Column:
    """Build an ``isin``-style predicate in one JVM call, optimized for Parquet data skipping."""
    literals = [_to_sql_literal(value) for value in sorted(set(values) - {None})]
    size = (
        _IN_LIST_SIZE
        if len(literals) <= _IN_LIST_SIZE * _MAX_IN_LISTS
        else len(literals)
    )
    in_lists = (
        ", ".join(literals[i : i + size]) for i in range(0, len(literals), size)
    )
    return expr(
        " OR ".join(f"`{column}` IN ({in_list})" for in_list in in_lists) or "false"
    )


@dataclass(frozen=True)
class Keys:
    """A set of distinct keys (`rows`) with a pushdown predicate that keeps at least all matches.

    Up to `MAX_PUSHED_KEYS` keys are inlined in the predicate. Larger sets stay on the executors and
    only their min/max range is pushed down. Above `MAX_BROADCAST_KEYS`, a bounded-size Bloom filter
    is broadcast instead of the keys, and only rows that pass it are shuffled. All strategies return
    the same rows.
    """

    rows: DataFrame
    count: int
    pushed: Column
    is_exact: bool = False

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Keys":
        """Build a key set from `keys_df`, which must have only key columns and be cheap to recompute."""
        spark = keys_df.sparkSession
        limit = int(spark.conf.get(PUSHED_KEYS_SETTING, str(MAX_PUSHED_KEYS)))
        columns = [
            name
            for name, dtype in keys_df.dtypes
            if dtype in ("string", "bigint", "int")
        ]
        head = keys_df.distinct().limit(limit + 1).toArrow()
        if len(head) <= limit:
            predicates = [
                build_in_predicate(name, head[name].to_pylist()) for name in columns
            ]
            local_df = spark.createDataFrame(head, keys_df.schema)
            is_exact = len(columns) == len(keys_df.columns) == 1
            return cls(
                local_df, len(head), reduce(and_, predicates, lit(True)), is_exact
            )
        distinct_df = materialize(keys_df.distinct())
        range_exprs = (array(F.min(name), F.max(name)) for name in columns)
        count, *ranges = distinct_df.agg(F.count("*"), *range_exprs).first()
        predicates = [
            col(name).between(*bounds)
            for name, bounds in zip(columns, ranges, strict=True)
        ]
        return cls(distinct_df, count, reduce(and_, predicates, lit(True)))

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join). Null keys never match."""
        candidates_df = rows.filter(self.pushed)
        return (
            candidates_df if self.is_exact else self._join(candidates_df, "left_semi")
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not match any key (anti join)."""
        if self.is_exact:
            return rows.filter(~self.pushed.eqNullSafe(True))
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        join_keys = self.rows.columns
        if self.count <= MAX_BROADCAST_KEYS:
            keys_df = broadcast_if_small(self.rows, self.count)
            return rows.join(keys_df, join_keys, how).select(rows.columns)
        slot, bitmask = self._sieve_place()
        bloom_filter_df = broadcast_if_small(self._sieve, _SIEVE_SLOTS)
        probed_df = rows.join(bloom_filter_df, slot == col("_slot"), "left")
        might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
        # Force a sort-merge join: materialized keys inherit their source's size estimate, which
        # could make them look small enough to broadcast.
        joined_df = (
            probed_df.filter(might_match)
            .join(self.rows.hint("merge"), join_keys, how)
            .select(rows.columns)
        )
        if how == "left_semi":
            return joined_df
        return joined_df.union(probed_df.filter(~might_match).select(rows.columns))

    def _sieve_place(self) -> tuple[Column, Column]:
        key_hash = xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in self.rows.schema)
        )
        offsets = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (32, 40, 48)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return pmod(key_hash, lit(_SIEVE_SLOTS)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        slot, bitmask = self._sieve_place()
        keys_by_slot = self.rows.groupBy(slot.alias("_slot"))
        return materialize(keys_by_slot.agg(bit_or(bitmask).alias("_bits")))


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, shuffling only key hashes and rows that share a hash.

    The input is scanned three times, so it should be read directly from files.
    """
    if fits_in_one_split(rows):
        return rows.dropDuplicates([key])
    hashed_df = rows.withColumn("_hash", xxhash64(key))
    duplicate_hashes = Keys.of(
        materialize(hashed_df.groupBy("_hash").count().filter("count > 1")[["_hash"]])
    )
    deduplicated_df = duplicate_hashes.select(hashed_df).dropDuplicates([key])
    return (
        duplicate_hashes.exclude(hashed_df).unionByName(deduplicated_df).drop("_hash")
    )
