"""Skew-resistant top-N per group, without shuffling a large group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    dense_rank,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from townvoice.operators.distribution import scan_task_count

# Approximate number of rows that one task reads from its file split.
ROWS_PER_TASK = 100_000


def bucket_counts_per_level(
    rows: DataFrame, n: int, cut_by_tasks: int | None = None
) -> list[int]:
    """Return the bucket count for each `top_n` reduction level; empty if one task is enough."""
    num_partitions = cut_by_tasks or scan_task_count(rows)
    fan_in = max(2, ROWS_PER_TASK // max(n, 1))
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    bucket_counts = [] if cut_by_tasks or n <= pushdown_threshold else [num_partitions]
    while (num_partitions := math.ceil(num_partitions / fan_in)) > 1:
        bucket_counts.append(num_partitions)
    return bucket_counts


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    *,
    rank: str = "rank",
    ties_share_rank: bool = False,
    cut_by_tasks: int | None = None,
) -> DataFrame:
    """Keep the first `n` rows of each group in `order`, numbered from 1 in the column `rank`.

    Spark pushes the limit below the shuffle, so a group's final task gets at most `n` rows from
    each map task. If there are so many input splits that this still exceeds `ROWS_PER_TASK`, the
    partial results first go through a tree reduction. All rows do if `n` is too large for limit
    pushdown, unless `cut_by_tasks` gives the number of tasks that have already limited them.
    """
    rank_expr = dense_rank() if ties_share_rank else row_number()

    def limit_per_group(candidates: DataFrame, *group_cols: str) -> DataFrame:
        row_rank = rank_expr.over(Window.partitionBy(*group_cols).orderBy(*order))
        return candidates.withColumn(rank, row_rank).filter(col(rank) <= n)

    levels = bucket_counts_per_level(rows, n, cut_by_tasks)
    source_id = spark_partition_id()
    for num_buckets in levels:
        rows = limit_per_group(
            rows.withColumn("_heat", source_id % num_buckets), *keys, "_heat"
        )
        source_id = col("_heat")
    return limit_per_group(rows.drop("_heat") if levels else rows, *keys)


def collect_ranked_list(value: Column | str, rank: str = "rank") -> Column:
    """Aggregate a group already limited by `top_n` into an array of `value` in rank order.

    Rows where `value` is null are skipped.
    """
    value = col(value) if isinstance(value, str) else value
    ranked = when(value.isNotNull(), struct(rank, value.alias("value")))
    return sort_array(collect_list(ranked))["value"]


def or_empty(array: str) -> Column:
    """Replace a null array, e.g. from an outer join, with an empty array."""
    return coalesce(array, F.array()).alias(array)
