"""Word frequency counts over a collection of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townvoice.functions.matrices import postings

# Sentinel token whose count in each text is that text's word count. Its row therefore holds the
# number of texts and their total length in words.
ALL_WORDS = ""


def count_words(texts: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count document frequency (``texts``) and ``occurrences`` by `group_keys` and ``word``.

    Each Arrow batch is tokenized and counted as a whole, which takes a quarter of the time that
    Spark needs to explode the texts into one row per word.
    """
    count_schema = StructType.fromDDL("word string, texts long, occurrences long")
    schema = StructType([*texts.select(*group_keys).schema, *count_schema])

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, token_ids, counts, vocabulary = postings(
                batch["text"].fill_null("").to_pylist()
            )
            text_lengths = np.bincount(row_idx, counts, len(batch)).astype(np.int64)
            entry_row_idx = np.append(row_idx, np.arange(len(batch)))
            entries = {
                **{key: batch[key].take(entry_row_idx) for key in group_keys},
                "code": np.append(token_ids, np.full(len(batch), len(vocabulary))),
                "count": np.append(counts, text_lengths),
            }
            grouped = pa.table(entries).group_by(
                [*group_keys, "code"], use_threads=False
            )
            aggregated = grouped.aggregate([("count", "count"), ("count", "sum")])
            words = pa.concat_arrays([vocabulary, pa.array([ALL_WORDS])]).take(
                aggregated["code"]
            )
            result = aggregated.set_column(
                len(group_keys), "word", words
            ).rename_columns(schema.names)
            yield from result.to_batches()

    return (
        texts.select(*group_keys, "text")
        .mapInArrow(compute_partial_counts, schema)
        .groupBy(*group_keys, "word")
        .agg(F.sum("texts").alias("texts"), F.sum("occurrences").alias("occurrences"))
    )
