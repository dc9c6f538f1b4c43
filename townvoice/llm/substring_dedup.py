"""Substring deduplication: keep each long passage only in the first document that contains it.

Nearly every word starts a window, so grouping all windows would shuffle several times the corpus
size. Instead, documents are shuffled once into logical partitions of bounded size (the ``part``
column), which are then read in three passes:

1. Each partition adds its windows to a `CountMin` sketch, at about two bytes per counter.
2. Windows that the merged sketch flags as candidate duplicates are grouped by fingerprint, first
   within and then across partitions. This yields the minimum document id for each window.
3. Each partition removes the windows that also occur in a document with a smaller id.

Sketches and fingerprints are both aggregated through a `MergeTree`, so the number of messages per
partition is bounded and the parallelism of every shuffle scales with the corpus.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from townvoice.llm import arrays
from townvoice.llm.count_min import CountMin
from townvoice.llm.merge_tree import MergeTree
from townvoice.llm.rows import MAX_DOC_ID, fingerprint, text_or_empty
from townvoice.llm.words import Words, text_batch_slices, window_hashes
from townvoice.operators.distribution import lookup_join, task_slots

_BYTES_PER_WORD = 6
_SKETCH_SCHEMA = "part long, slice long, counters binary"
_CANDIDATES_SCHEMA = (
    "part long, slice long, high array<long>, low array<int>, first array<long>,"
    " has_later array<boolean>, window array<int>"
)
_DUPLICATES_SCHEMA = "part long, slice long, window array<int>, first array<long>"
_DEDUPED_SCHEMA = (
    "high long, low long, doc_id long, text string, n_words long, n_removed long"
)
_ROW_KEY = ["high", "low"]


@dataclass(frozen=True)
class SizingConfig:
    """Partition and sketch sizing. These settings affect performance only, not the result.

    A narrower or shallower sketch passes more unique windows to the exact grouping; the default
    false positive rate is about 1 in 70. Fan-out per partition is limited to ``2**fan_bits``. By
    default, the merge tree needs a second level from 3 GB of text and a third from 3 TB.
    """

    part_bytes: int = 8 << 20
    counters_per_word: float = 8
    depth: int = 2
    fan_bits: int = 10


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    values = table[name].combine_chunks()
    values = values.flatten() if pa.types.is_list(values.type) else values
    return values.to_numpy(zero_copy_only=False)


class _PartitionWindows:
    """The word windows of a partition's documents, indexed consistently across passes."""

    def __init__(self, docs: pa.Table, size: int):
        ids = docs["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        order = np.lexsort(
            [*(_column_to_numpy(docs, key_col) for key_col in _ROW_KEY), ids]
        )
        self.docs = docs.take(order).combine_chunks()
        texts = self.docs["text"].chunk(0)
        self.pieces = [
            (batch, Words.of(texts[batch])) for batch in text_batch_slices(texts)
        ]
        self.size = size
        word_counts = np.concatenate([words.counts for _, words in self.pieces])
        self.ids = np.repeat(ids[order], np.maximum(word_counts - size + 1, 0))

    def hashes(self, seed: int) -> np.ndarray:
        """Return one 64-bit half of each window's fingerprint."""
        return np.concatenate(
            [
                window_hashes(w.hashes(seed), *w.windows(self.size))
                for _, w in self.pieces
            ]
        )


def _with_partition_id(docs: pa.Table, messages: pa.Table) -> pa.Table:
    return messages.add_column(0, "part", pa.repeat(docs["part"][0], len(messages)))


def _unpack_sketches(sketches: pa.Table) -> tuple[np.ndarray, pa.Array]:
    return _column_to_numpy(sketches, "slice"), sketches["counters"].combine_chunks()


def _build_sketch(size: int, sketch: CountMin, shift: int, docs: pa.Table) -> pa.Table:
    columns = sketch.count(_PartitionWindows(docs, size).hashes(0), shift)
    return _with_partition_id(docs, pa.table(list(columns), ["slice", "counters"]))


def _add_sketches(
    sketch: CountMin, wide: int, narrow: int, sketches: pa.Table
) -> pa.Table:
    return pa.table(
        list(sketch.add(*_unpack_sketches(sketches), wide, narrow)),
        ["slice", "counters"],
    )


def _merge_sketches(
    sketch: CountMin, wide: int, narrow: int, sketches: pa.Table, above: pa.Table | None
) -> pa.Table:
    counters = sketches["counters"].combine_chunks()
    if above is None:
        merged = sketch.merge(counters)
    else:
        merged = sketch.hand_back(counters, *_unpack_sketches(above), wide, narrow)
    responses = sketches.select(["part", "slice"]).append_column("counters", merged)
    return responses.filter(pc.greater(pc.binary_length(merged), 0))


def _group(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal fingerprints and return the sort order and each group's start and size."""
    order = np.argsort(high)
    sorted_high = high[order]
    starts, sizes = arrays.find_runs(sorted_high, low[order])
    if not np.diff(sorted_high[starts]).all():
        order = np.lexsort([low, high])
        starts, sizes = arrays.find_runs(sorted_high, low[order])
    return order, starts, sizes


def _pack_candidates(buckets: int, shift: int, **fields: np.ndarray) -> pa.Table:
    """Pack candidates into one row of lists per bucket, sorted by window index to compress well."""
    bucket = fields["high"] % buckets >> shift
    order = np.argsort(bucket << 32 | fields["window"])
    bucket = bucket[order]
    starts, sizes = arrays.find_runs(bucket)
    rows = arrays.sizes_to_parent_indices(sizes)
    lists = {
        k: arrays.to_list_array(pa.array(v[order]), rows, len(sizes))
        for k, v in fields.items()
    }
    return pa.table({"slice": bucket[starts], **lists})


def _find_candidates(
    size: int,
    sketch: CountMin,
    shift: int,
    as_claims: partial,
    docs: pa.Table,
    merged: pa.Table,
) -> pa.Table:
    """Return a partition's distinct candidate duplicate windows with their local minimum doc id."""
    partition = _PartitionWindows(docs, size)
    high = partition.hashes(0)
    windows = sketch.repeated(high, *_unpack_sketches(merged), shift)
    high = high[windows]
    low = partition.hashes(1)[windows]
    order, starts, _ = _group(high, low)
    earliest, latest = (
        ufunc.reduceat(order, starts) for ufunc in (np.minimum, np.maximum)
    )
    min_ids = partition.ids[windows[earliest]]
    candidates = as_claims(
        high=high[earliest].view(np.int64),
        low=low[earliest].astype(np.int32),
        first=min_ids,
        has_later=partition.ids[windows[latest]] > min_ids,
        window=windows[earliest].astype(np.int32),
    )
    return _with_partition_id(docs, candidates)


def _merge_candidates(
    buckets: int, wide: int, narrow: int, claims: pa.Table
) -> pa.Table:
    """Merge candidates across partitions by fingerprint, setting ``window`` to the group index."""
    high = _column_to_numpy(claims, "high")
    low = _column_to_numpy(claims, "low")
    order, starts, _ = _group(high, low)
    return _pack_candidates(
        buckets,
        narrow,
        high=high[order[starts]],
        low=low[order[starts]],
        first=np.minimum.reduceat(_column_to_numpy(claims, "first")[order], starts),
        has_later=np.zeros(len(starts), bool),
        window=np.arange(len(starts), dtype=np.int32),
    )


def _resolve_duplicates(
    wide: int, narrow: int, claims: pa.Table, above: pa.Table | None
) -> pa.Table:
    """Return each window's global minimum doc id to the partitions with duplicates to remove."""
    local_min_ids = _column_to_numpy(claims, "first")
    order, starts, sizes = _group(
        _column_to_numpy(claims, "high"), _column_to_numpy(claims, "low")
    )
    group_min_ids = np.minimum.reduceat(local_min_ids[order], starts)
    if above is not None:
        group_min_ids[_column_to_numpy(above, "window")] = _column_to_numpy(
            above, "first"
        )
    global_min_ids = np.empty_like(local_min_ids)
    global_min_ids[order] = np.repeat(group_min_ids, sizes)
    is_duplicate = (local_min_ids > global_min_ids) | _column_to_numpy(
        claims, "has_later"
    )
    rows = pc.list_parent_indices(claims["first"].combine_chunks()).to_numpy()[
        is_duplicate
    ]
    fields = {"window": _column_to_numpy(claims, "window"), "first": global_min_ids}
    lists = {
        k: arrays.to_list_array(pa.array(v[is_duplicate]), rows, len(claims))
        for k, v in fields.items()
    }
    duplicates = pa.table({"part": claims["part"], "slice": claims["slice"], **lists})
    return duplicates.take(np.unique(rows))


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    removed = np.flatnonzero(is_removed)
    text_ends = words.text_bounds[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[removed + 1]
    starts = np.sort(np.append(words.starts[removed], text_ends))
    ends = np.minimum(next_starts, text_ends[words.owners[removed]])
    ends = np.sort(np.append(ends, text_ends + 1))
    run_lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0)
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_bytes = arrays.sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, words.text_bounds)
    ]
    texts = arrays.to_binary_array(
        words.data[keep_mask], words.text_bounds - removed_bytes
    )
    return texts.view(pa.large_string()).cast(pa.string())


def _deduplicate_partition(size: int, docs: pa.Table, verdicts: pa.Table) -> pa.Table:
    partition = _PartitionWindows(docs, size)
    high = partition.hashes(0)
    low = partition.hashes(1)
    dup_windows = _column_to_numpy(verdicts, "window")
    match_indices = (
        pc.index_in(high, pa.array(high[dup_windows])).fill_null(-1).to_numpy()
    )
    windows = np.flatnonzero(match_indices >= 0)
    match_indices = match_indices[windows]
    is_duplicate = np.zeros(len(high), bool)
    is_duplicate[windows] = (low[windows] == low[dup_windows[match_indices]]) & (
        partition.ids[windows] > _column_to_numpy(verdicts, "first")[match_indices]
    )

    results, offset = [], 0
    for batch, words in partition.pieces:
        starts, ends = words.windows(size)
        dup_mask = is_duplicate[offset : offset + len(starts)]
        offset += len(starts)
        is_removed = arrays.coverage_mask(len(words), starts[dup_mask], ends[dup_mask])
        columns = {
            "text": _remove_words(words, is_removed),
            "n_words": words.counts,
            "n_removed": np.bincount(
                words.owners[is_removed], minlength=len(words.counts)
            ),
        }
        results.append(
            pa.table(
                {k: partition.docs[k][batch] for k in (*_ROW_KEY, "doc_id")} | columns
            )
        )
    return pa.concat_tables(results)


def _deduplicate_passages(
    df: DataFrame, total_bytes: int, size: int, sizing: SizingConfig
) -> DataFrame:
    slots = task_slots(df.sparkSession)
    num_partitions = max(math.ceil(total_bytes / sizing.part_bytes), 4 * slots)
    width = sizing.counters_per_word * total_bytes / _BYTES_PER_WORD
    sketch = CountMin.with_width(width, sizing.depth, min_slices=2 * slots)
    partitioned_df = df.withColumn("part", pmod("high", lit(num_partitions)))
    num_tasks = math.ceil(num_partitions / 2)
    # All three passes reuse this shuffle.
    by_partition = partitioned_df.repartition(num_tasks, "part").groupBy("part")
    sketch_tree = MergeTree(sketch.depth * sketch.slices, sizing.fan_bits, num_tasks)
    candidate_tree = MergeTree(num_partitions, sizing.fan_bits, num_tasks)
    shift = sketch_tree.shifts[0]

    def cogroup_with_docs(messages: DataFrame, func: partial, schema: str) -> DataFrame:
        return by_partition.cogroup(messages.groupBy("part")).applyInArrow(func, schema)

    sketches = by_partition.applyInArrow(
        lambda docs: _build_sketch(size, sketch, shift, docs), _SKETCH_SCHEMA
    )
    merge_steps = partial(_add_sketches, sketch), partial(_merge_sketches, sketch)
    merged = sketch_tree.exchange(sketches, *merge_steps, _SKETCH_SCHEMA)
    pack = partial(_pack_candidates, num_partitions, candidate_tree.shifts[0])
    candidates = cogroup_with_docs(
        merged, partial(_find_candidates, size, sketch, shift, pack), _CANDIDATES_SCHEMA
    )
    duplicates = candidate_tree.exchange(
        candidates,
        partial(_merge_candidates, num_partitions),
        _resolve_duplicates,
        _DUPLICATES_SCHEMA,
    )
    return cogroup_with_docs(
        duplicates, partial(_deduplicate_partition, size), _DEDUPED_SCHEMA
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_words`` and ``n_removed``.

    A word is removed if it lies in a span of `window` words that also occurs in a document with a
    smaller id. Words are split on whitespace and compared without normalization, and spans are
    matched against the original input. The remaining text keeps its formatting. Spans are
    identified by a fingerprint of at least 96 bits.

    Duplicates within one document, or between rows with the same id, are kept. A null text has no
    words. Each partition emits a passage only once, regardless of its frequency.
    """
    text = text_or_empty()
    keyed_df = docs.select(
        fingerprint(col("doc_id"), text).alias("row_key"),
        col("doc_id").cast("long"),
        text.alias("text"),
    ).select("row_key.*", "doc_id", "text")
    row_bytes = octet_length("text").cast("long") + 32
    key_sizes = keyed_df.groupBy("high").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    totals = key_sizes.agg(
        F.sum("all"), F.sum("one"), F.max(col("all") - col("one"))
    ).first()
    total_bytes, distinct_bytes, max_duplicate_bytes = (total or 0 for total in totals)
    if max_duplicate_bytes <= sizing.part_bytes:
        return _deduplicate_passages(keyed_df, total_bytes, window, sizing).drop(
            *_ROW_KEY
        )
    # A heavily duplicated row would skew its partition, so process distinct rows and join back.
    deduped_df = _deduplicate_passages(
        keyed_df.dropDuplicates(_ROW_KEY), distinct_bytes, window, sizing
    )
    return lookup_join(keyed_df.select(_ROW_KEY), deduped_df, _ROW_KEY, "low").drop(
        *_ROW_KEY
    )
