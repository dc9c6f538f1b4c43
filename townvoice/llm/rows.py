"""Row fingerprinting and ordering helpers that use only built-in Spark functions.

Ids may be null or duplicated, so operators work on narrow rows keyed by a document fingerprint
and join the text back on that fingerprint at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from townvoice.operators.distribution import lookup_join, task_count
from townvoice.sources.workspace import materialize

WHITESPACE_CHARS = " \t\n\v\f\r"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a numeric sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of `columns` that accounts for nulls and their positions."""
    inputs = [expr for column in columns for expr in (column.isNull(), column)]
    return struct(
        *(xxhash64(lit(half), *inputs).alias(half) for half in ("high", "low"))
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Return the `fingerprint` of all columns of `df`."""

    def to_hashable(name: str, dtype: str) -> Column:
        column = col("`" + name.replace("`", "``") + "`")
        return (
            to_json(struct(column)) if "map<" in dtype or "variant" in dtype else column
        )

    return fingerprint(*(to_hashable(name, dtype) for name, dtype in df.dtypes))


def join_source_rows(df: DataFrame, source_df: DataFrame, salt_col: str) -> DataFrame:
    """Add a ``row`` struct holding the source row whose `row_fingerprint` matches ``row_key``.

    Source rows are deduplicated, so duplicates are sent over the network once. Skewed join keys
    in `df` are split across tasks by `salt_col`.
    """
    keyed = source_df.select(
        row_fingerprint(source_df).alias("row_key"), struct("*").alias("row")
    )
    return lookup_join(df, keyed.dropDuplicates(["row_key"]), ["row_key"], salt_col)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `amounts`, grouped by `within`.

    Rows are range-partitioned by `order_by`, so large groups and long runs of ties can span
    partitions. Each sum is the partition-local sum plus the totals of the preceding partitions.
    Ties are ordered arbitrarily. `df` is read twice, so it should be narrow and cheap to compute.
    """
    num_partitions = task_count(df)
    # A struct is never null, so rows with a null group key join like any other group.
    group_key = struct(col(within) if within else lit(0))
    # The input partition id breaks ties and is stable across task retries.
    partitioned = materialize(
        df.withColumns({"_group": group_key, "_origin": spark_partition_id()})
        .repartitionByRange(num_partitions, "_group", *order_by, "_origin")
        .withColumn("_range", spark_partition_id())
    )

    def sum_preceding(amount: Column | str, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(frame), lit(0))

    range_keys = ["_group", "_range"]
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    offsets = totals.select(
        *range_keys, *(sum_preceding(n, group_window).alias(f"_{n}") for n in amounts)
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    local_sums = partitioned.repartitionByRange(num_partitions, "_range").withColumns(
        {name: sum_preceding(amount, range_window) for name, amount in amounts.items()}
    )
    prefix_sums = [(col(name) + col(f"_{name}")).alias(name) for name in amounts]
    return local_sums.join(offsets, range_keys).select(*df.columns, *prefix_sums)
