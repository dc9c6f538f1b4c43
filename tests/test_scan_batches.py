"""A scan kernel's memory usage is bounded regardless of the session's Arrow batch size."""

import pyarrow as pa
from pyspark.sql.types import StructType

from townvoice.operators.scans import scan_corpus


def test_kernel_receives_all_rows_in_bounded_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})

    def get_batch_sizes(_, batches):
        yield pa.table({"rows": [len(batch) for batch in batches]})

    corpus = spark.range(0, 10_000, 1, 1)
    schema = StructType.fromDDL("rows long")
    batch_sizes = scan_corpus(spark.range(1), corpus, get_batch_sizes, schema).collect()
    assert [row.rows for row in batch_sizes] == [4096, 4096, 1808]
