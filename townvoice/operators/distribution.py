"""Partitioning and join utilities: size-checked broadcasts, salted joins and task counts."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000

_SALT = "_salt"
_MIN_HOT_ROWS = 32
# Spark's minimum file split size, regardless of how many cores are idle.
_SMALLEST_SPLIT_BYTES = 4 << 20
_TASK_BYTES = 32 << 20
_LONG_TASK_BYTES = 4 << 30
_UNKNOWN_SIZE = 2**63 - 1


def task_slots(spark: SparkSession) -> int:
    """Return the task slot count, at least the shuffle partition count under dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Overestimates after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _input_tables(rows: DataFrame) -> list:
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [tables.apply(i) for i in range(tables.size())]


def _input_splits(rows: DataFrame, split_bytes: int) -> int:
    """Estimate the number of splits of size `split_bytes` in the input tables of `rows`."""

    def count_splits(table) -> int:
        # Checkpoints and streaming micro-batches have partitions but no reliable size statistics.
        if table.nodeName() == "LogicalRDD":
            return table.rdd().getNumPartitions()
        size = int(table.stats().sizeInBytes())
        return size // split_bytes if size < _UNKNOWN_SIZE else 0

    return sum(map(count_splits, _input_tables(rows)))


def fits_in_one_split(rows: DataFrame) -> bool:
    """Return whether the input tables of `rows` are known to fit in a single file split."""
    tables = _input_tables(rows)
    size = sum(int(table.stats().sizeInBytes()) for table in tables)
    return size < _SMALLEST_SPLIT_BYTES and all(
        t.nodeName() != "LogicalRDD" for t in tables
    )


def task_count(rows: DataFrame) -> int:
    """Choose a task count from the input size, for stages that adaptive execution can't tune."""
    return max(task_slots(rows.sparkSession), _input_splits(rows, _TASK_BYTES))


def scan_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks that scan the input tables of `rows`."""
    split_bytes = _sql_settings(rows.sparkSession).filesMaxPartitionBytes()
    return max(task_slots(rows.sparkSession), _input_splits(rows, split_bytes))


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Cap file splits at `size` bytes for scans started within this context."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(size, _sql_settings(spark).filesMaxPartitionBytes()))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _sql_settings(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _broadcast_threshold(spark: SparkSession) -> int:
    return _sql_settings(spark).autoBroadcastJoinThreshold()


def is_quick_to_read(rows: DataFrame) -> bool:
    """Return whether one short wave of tasks can scan all input tables of `rows`.

    Disabling broadcast joins also disables the optimizations that depend on this check.
    """
    spark = rows.sparkSession
    return _broadcast_threshold(spark) >= 0 and _input_splits(
        rows, _TASK_BYTES
    ) < task_slots(spark)


def _can_broadcast(rows: DataFrame, max_rows: int) -> bool:
    return (
        max_rows <= MAX_BROADCAST_ROWS and _broadcast_threshold(rows.sparkSession) >= 0
    )


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if their known upper bound `max_rows` is small enough.

    This avoids shuffling the other side of a join when the optimizer can't infer the bound.
    """
    return broadcast(rows) if _can_broadcast(rows, max_rows) else rows


def prefilter(rows: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Filter `rows` with a broadcast semi-join ahead of a later join with `keys`.

    If there are too many keys to broadcast, return `rows` unchanged, to be reduced before the join.
    """
    if not _can_broadcast(keys, max_keys):
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def spread(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition a table with fewer file splits than cores, ahead of expensive per-row work.

    Uses range partitioning if `order` columns are given.
    """
    cores = task_slots(rows.sparkSession)
    if _input_splits(rows, _SMALLEST_SPLIT_BYTES) >= cores:
        return rows
    return rows.repartitionByRange(cores, *order) if order else rows.repartition(cores)


def repartition_large_splits(rows: DataFrame, max_rows: int) -> DataFrame:
    """Repartition a table if any of its splits has more than `max_rows` rows.

    A Parquet row group is always read by one task, regardless of split size. A DataFrame with
    several input tables keeps the partitioning of its join or union.
    """
    if len(_input_tables(rows)) > 1 or fits_in_one_split(rows):
        return rows
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    largest, total = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    if (largest or 0) <= max_rows:
        return rows
    tasks = max(task_slots(rows.sparkSession), math.ceil(2 * total / max_rows))
    return rows.repartition(tasks, monotonically_increasing_id())


def long_task_count(rows: DataFrame) -> int:
    """Return a task count capped at a few waves, unless more are needed to bound input per task."""
    tasks = task_count(rows)
    soft_limit = 4 * task_slots(rows.sparkSession)
    return max(min(tasks, soft_limit), tasks * _TASK_BYTES // _LONG_TASK_BYTES)


def coalesce_to_long_tasks(rows: DataFrame) -> DataFrame:
    """Coalesce a large table's splits without a shuffle, for work that emits output per task."""
    return rows.coalesce(long_task_count(rows))


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys of a skewed join to split them across tasks; other keys are not split.

    The salt is a deterministic hash of the `by` column, so a retried task sends each row to the
    same partition. If a row has too many duplicates for one task, the input partition id is also
    hashed. `hot_hashes` maps each salt count to the hashes of the hot keys that use it.
    """

    keys: tuple[str, ...]
    by: str
    hot_hashes: Mapping[int, Sequence[int]] = field(default_factory=dict)
    has_many_copies: bool = False

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str], by: str) -> "Salting":
        """Detect hot keys, including null, with over half the rows of an average partition."""
        spark = rows.sparkSession
        num_slices = 2 * max(
            task_slots(spark), _sql_settings(spark).numShufflePartitions()
        )
        # Distinct rows hash evenly across these buckets, so a hot bucket indicates duplicates.
        bucket = pmod(xxhash64(*keys, by), lit(16 * num_slices)).alias("bucket")
        top_groups = (
            rows.select(xxhash64(*keys).alias("key"), bucket)
            .groupingSets([["key"], ["bucket"], []], "key", "bucket")
            .agg(count("*").alias("size"))
            .orderBy(desc("size"))
            .take(2 * num_slices + 1)
        )
        total = top_groups[0].size if top_groups else 0
        hot = [
            group
            for group in top_groups
            if group.size > max(total / num_slices, _MIN_HOT_ROWS)
        ]
        hot_hashes = defaultdict(list)
        for group in hot:
            if group.key is not None:
                num_salts = 2 ** math.ceil(
                    math.log2(2 * num_slices * group.size / total)
                )
                hot_hashes[num_salts].append(group.key)
        return cls(
            tuple(keys), by, hot_hashes, any(group.bucket is not None for group in hot)
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [*self.keys, _SALT] if self.hot_hashes else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its salt values."""
        if not self.hot_hashes:
            return rows
        extra_cols = [spark_partition_id()] if self.has_many_copies else []
        return rows.withColumn(
            _SALT, pmod(F.hash(self.by, *extra_cols), self._salt_count())
        )

    def place(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Salt and repartition rows by the join keys, for caching and reuse across joins."""
        return self.scatter(rows).repartition(tasks, *self.join_keys)

    def join(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to `lookup`, replicating its hot-key rows once per salt value."""
        if self.hot_hashes:
            salt_values = sequence(lit(0), self._salt_count() - 1)
            lookup = lookup.withColumn(_SALT, explode(salt_values))
        return salted.join(lookup, self.join_keys, how).drop(_SALT)

    def _salt_count(self) -> Column:
        key_hash = xxhash64(*self.keys)
        counts = (
            when(key_hash.isin(*hashes), n) for n, hashes in self.hot_hashes.items()
        )
        return coalesce(*counts, lit(1))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    scatter_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, handling key skew.

    A lookup table within Spark's broadcast threshold is broadcast. A larger one is shuffled, with
    hot keys salted by the `scatter_by` column. `rows` is never broadcast, because Spark
    underestimates exploded data as being the size of its source table.
    """
    if estimated_bytes(lookup) <= _broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), how)
    salting = Salting.measure(rows, keys, scatter_by)
    hinted_lookup = lookup.hint("merge") if how == "inner" else lookup
    return salting.join(salting.scatter(rows), hinted_lookup, how)
