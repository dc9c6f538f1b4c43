"""Inverted index segments, each stored and shuffled in place of a few megabytes of raw text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townvoice.llm import arrays
from townvoice.llm.words import Words, text_batch_slices


def postings(
    term_ids: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (term, text) pairs, sorted by term then text, with their frequencies."""
    keys = term_ids.astype(np.int64) << 32 | text_indices
    keys.sort()
    starts, counts = arrays.find_runs(keys)
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class Segment:
    """An inverted index with text `ids`, `lengths` in words, and a posting list per local term.

    Posting lists are stored contiguously and sized by `list_sizes`: the text at ``holders[n]``
    contains the term ``counts[n]`` times. A segment is independent of the rest of the corpus.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    list_sizes: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: pa.Array) -> "Segment":
        """Tokenize `texts` and build a segment. Requires at least one text."""
        batches, lengths = [], []
        for batch_slice in text_batch_slices(texts):
            words = Words.normalized(texts[batch_slice])
            batches.append(words.spellings().dictionary_encode())
            lengths.append(words.counts)
        vocabulary = pa.concat_arrays(
            [batch.dictionary for batch in batches]
        ).dictionary_encode()
        starts = arrays.sizes_to_offsets([len(batch.dictionary) for batch in batches])
        term_id_map = vocabulary.indices.to_numpy()
        lengths = np.concatenate(lengths)
        words = [
            term_id_map[start + batch.indices.to_numpy()]
            for start, batch in zip(starts, batches)
        ]
        term_ids, text_indices, counts = postings(
            np.concatenate(words), arrays.sizes_to_parent_indices(lengths)
        )
        return cls(
            ids,
            lengths,
            vocabulary.dictionary,
            np.bincount(term_ids),
            text_indices,
            counts,
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "Segment":
        """Deserialize a segment from the output of `pack`."""
        reader = pa.ipc.open_stream(
            packed, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        ids, lengths, terms, *posting_arrays = (
            field.flatten() for field in reader.read_next_batch().columns
        )
        posting_arrays = (
            values.to_numpy().astype(np.int64) for values in posting_arrays
        )
        return cls(ids.to_numpy(), lengths.to_numpy(), terms, *posting_arrays)

    def pack(self) -> bytes:
        """Serialize the segment as a compressed, single-row Arrow IPC stream."""
        posting_arrays = self.list_sizes, self.holders, self.counts
        downcast = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in posting_arrays
        )
        fields = [self.ids, self.lengths, self.terms, *downcast]
        columns = [pa.ListArray.from_arrays([0, len(field)], field) for field in fields]
        batch = pa.record_batch(columns, list(vars(self)))
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def statistics(self) -> pa.RecordBatch:
        """Return each ``term`` with its document frequency (``texts``) and total count (``words``)."""
        totals = np.diff(
            arrays.sizes_to_offsets(self.counts)[
                arrays.sizes_to_offsets(self.list_sizes)
            ]
        )
        terms = self.terms.cast(pa.binary())
        return pa.record_batch(
            {"term": terms, "texts": self.list_sizes, "words": totals}
        )

    def postings_of(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `postings` of the terms in `vocabulary`, with vocabulary indices as term ids."""
        # Build the hash table from the segment's terms, which are the smaller side.
        positions = pc.index_in(vocabulary, self.terms)
        term_ids = np.flatnonzero(positions.is_valid())
        local_ids = positions.drop_null().to_numpy()
        sizes = self.list_sizes[local_ids]
        indices = arrays.ranges(
            arrays.sizes_to_offsets(self.list_sizes)[local_ids], sizes
        )
        return np.repeat(term_ids, sizes), self.holders[indices], self.counts[indices]
