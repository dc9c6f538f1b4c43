"""Pack documents into fixed-length training sequences, splitting only those that are too long.

`tokenize_and_chunk` produces token chunks, `pack_chunks` assigns each a sequence and offset, and
`assemble_sequences` concatenates each sequence's chunks. The planner sees only a length histogram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from townvoice.llm import arrays
from townvoice.llm.length_patterns import Pattern, plan_patterns
from townvoice.llm.rows import (
    join_source_rows,
    row_fingerprint,
    text_or_empty,
    with_prefix_sums,
)
from townvoice.llm.token_ids import ID_TYPE, TextTokenizer
from townvoice.llm.words import text_batch_slices
from townvoice.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TEXT_BATCH_BYTES = 4 << 20


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split the tokens into chunks of `max_tokens`.

    A document's last chunk may be shorter. Each row has the ``doc_id``, the zero-based chunk index
    ``piece``, the ``start`` token offset in the document, the ``length``, and the token ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields only `eos_id`, and invalid
    UTF-8 bytes are treated as replacement characters.
    """
    if max_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = tokenizer_bc.value.token_ids(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], eos_id)
        doc_lengths = np.diff(doc_offsets) + 1
        chunk_counts = -(-doc_lengths // max_tokens)
        doc_indices = arrays.sizes_to_parent_indices(chunk_counts)
        chunk_indices = arrays.ranges(0, chunk_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * max_tokens, max_tokens
        )
        chunks = arrays.to_binary_array(
            ids.view(np.uint8), ID_TYPE.itemsize * arrays.sizes_to_offsets(lengths)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "ids": chunks.cast(pa.binary()),
            }
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                chunk_batch(batch[span])
                for span in text_batch_slices(batch["text"], _TEXT_BATCH_BYTES)
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("long"), text).mapInArrow(
        chunk_partition, _CHUNKS_SCHEMA
    )


@dataclass(frozen=True)
class _Seats:
    """A lookup table from a chunk's index, in length order, to its slot in the packing plan.

    Chunks starting at index ``firsts[n]`` have length ``lengths[n]``. They are assigned round-robin
    to the ``repeats[n]`` sequences starting at ``sequences[n]``, and are laid out contiguously from
    ``offsets[n]``.
    """

    firsts: np.ndarray
    lengths: np.ndarray
    sequences: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[Pattern]) -> "_Seats":
        rows, sequence_id = [], 0
        for length_counts, repeats in patterns:
            offset = 0
            for length, count in length_counts.items():
                rows.append((length, sequence_id, repeats, offset, count * repeats))
                offset += count * length
            sequence_id += repeats
        *columns, slot_counts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return cls(arrays.sizes_to_offsets(slot_counts), *columns)

    def find(self, chunk_indices: np.ndarray) -> list[np.ndarray]:
        row = np.searchsorted(self.firsts, chunk_indices, "right") - 1
        slot, repeat = np.divmod(chunk_indices - self.firsts[row], self.repeats[row])
        return [
            self.sequences[row] + repeat,
            self.offsets[row] + slot * self.lengths[row],
        ]


def pack_chunks(chunks: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, contiguous from 0.

    Each row must have a ``length`` between 1 and `max_tokens`. Rows are indexed in parallel by
    length and content fingerprint, and the index determines the slot. The result is therefore
    independent of partitioning, and each duplicate row gets its own slot.
    `chunks` is read twice, so it should be materialized.
    """
    length = col("length").cast("long")
    length_or_zero = (
        when(length.between(1, max_tokens), length).otherwise(0).alias("length")
    )
    keys = materialize(
        chunks.select(length_or_zero, row_fingerprint(chunks).alias("row_key"))
    )
    histogram = np.zeros(max_tokens + 1, np.int64)
    for chunk_length, count in keys.groupBy("length").count().collect():
        histogram[chunk_length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {max_tokens}")
    slots_bc = chunks.sparkSession.sparkContext.broadcast(
        _Seats.of(plan_patterns(histogram))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(chunk_indices: pa.Array) -> pa.Array:
        slots = slots_bc.value.find(chunk_indices.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    indexed = materialize(with_prefix_sums(keys, ["length", "row_key"], number=lit(1)))
    assignments = indexed.select(
        "row_key", "number", assign_slots("number").alias("seat")
    )
    row = col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, col("seat")[name])
    return (
        join_source_rows(assignments, chunks, "number")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Combine chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries that attention must not cross. Sequences are not padded.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    assembled = sequences.select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    return assembled.toDF("sequence_id", "ids", "doc_ids", "offsets")
