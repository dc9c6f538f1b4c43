"""Offset/limit slicing of a corpus in id order, without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from townvoice.operators.distribution import lookup_join
from townvoice.sources.workspace import materialize


def slice_corpus(
    documents: DataFrame, max_records: int = 0, offset: int = 0
) -> DataFrame:
    """Return up to `max_records` rows (0 for no limit), starting at ``position`` `offset`.

    Positions are zero-based in ``document_id`` order, and each duplicate gets its own. Only the ids
    are sorted, into range partitions whose sizes give each partition's start offset. Texts are
    joined afterwards, and only for the partitions that overlap the slice.
    """
    if max_records < 0 or offset < 0:
        raise ValueError("max_records and offset can't be negative")
    # The input partition id is a secondary sort key, so duplicates can span range partitions.
    sorted_ids = materialize(
        documents.select("document_id", spark_partition_id().alias("origin"))
        .orderBy("document_id", "origin")
        .select(
            "document_id",
            spark_partition_id().alias("range"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    partition_stats = sorted_ids.groupBy("range").agg(
        count("*").alias("size"),
        F.min("serial").alias("first_serial"),
        F.min("document_id").alias("first_id"),
        F.max("document_id").alias("last_id"),
    )
    partitions = sorted(partition_stats.collect())
    *start_offsets, total_rows = accumulate(
        (partition.size for partition in partitions), initial=0
    )
    end = offset + max_records if max_records else total_rows
    overlapping = [
        (partition, start)
        for partition, start in zip(partitions, start_offsets, strict=True)
        if start < end and start + partition.size > offset
    ]
    if not overlapping:
        return documents.limit(0).withColumn("position", lit(0).cast("long"))

    shifts = {
        partition.range: start - partition.first_serial
        for partition, start in overlapping
    }
    shifts_sql = ", ".join(
        str(shifts.get(partition_id, "null")) for partition_id in range(max(shifts) + 1)
    )
    position = expr(f"serial + get(array({shifts_sql}), range)").alias("position")
    slice_ids = sorted_ids.select("document_id", position).filter(
        position.between(offset, end - 1)
    )
    in_id_range = col("document_id").between(
        overlapping[0][0].first_id, overlapping[-1][0].last_id
    )
    documents_in_range = documents.filter(in_id_range).dropDuplicates(["document_id"])
    sliced = lookup_join(slice_ids, documents_in_range, ["document_id"], "position")
    return sliced.select(*documents.columns, "position")
