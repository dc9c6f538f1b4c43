"""Helpers for streaming from files and writing micro-batch results to tables.

Spark replays a micro-batch after a failure. All writes here are idempotent by key or by batch ID,
so each result is stored exactly once.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from townvoice.operators.distribution import task_slots
from townvoice.sources.files import PARQUET_GLOB, read_text
from townvoice.sources.tables import Table
from townvoice.sources.workspace import cached

BATCH_BYTES_PER_CORE = 256 << 20

# Use RocksDB because the deduplication state holds every review ID and does not fit on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files at `path` in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", PARQUET_GLOB)
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * task_slots(spark)
        )
    # The file source treats a plain path as a directory; a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(task_slots(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings and the shared `checkpoint` location a streaming query resumes from.

    With an `interval` such as ``"1 minute"``, the query keeps polling for new files. Without one,
    it processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch of new or updated rows, cached for repeated reads."""
        return self._start(stream, lambda batch_df, _: handler(batch_df))

    def merge(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Merge each micro-batch of new or updated rows into `table`."""
        return self.start(stream, table.merge)

    def append(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        table: Table,
        afterwards: Callable[[Table], None] = lambda _: None,
    ) -> StreamingQuery:
        """Append each transformed batch to `table` without reading or rewriting existing rows."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable across restarts from the same checkpoint.
            query_id = json.loads(
                read_text(table.spark, f"{self.checkpoint}/metadata")
            )["id"]
            table.append(transform(batch_df), batch=(query_id, batch_id))
            afterwards(table)

        return self._start(stream, append_batch)

    def _start(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) as cached_df:
                handler(cached_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
        with _use_state_store_defaults(stream.sparkSession):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
