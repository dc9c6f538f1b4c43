"""Bit-parallel search for words at edit distance 1 in a vocabulary shard, 64 words at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townvoice.llm import arrays

_BITS = 64
# Limits the bitsets held in memory per batch to a few megabytes.
_BITSET_WORDS_PER_BATCH = 1 << 16


class PositionIndex:
    """Index from (position, letter) to a bitset of the matching `words`, which must be distinct.

    Letter 0 is end-of-word padding, and every word is followed by at least one.
    """

    def __init__(self, words: pa.Array):
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        alphabet, letters = np.unique(code_points, return_inverse=True)
        self._letters = np.zeros((lengths.max() + 1, len(words)), np.int32)
        self._letters[
            arrays.ranges(0, lengths), arrays.sizes_to_parent_indices(lengths)
        ] = (letters + 1)
        self._slice_shape = len(alphabet) + 1, -(-len(words) // _BITS)

    def slices(self) -> Iterator[np.ndarray]:
        """Yield the per-letter bitsets one position at a time, to bound memory for long words."""
        chunks, bit_offsets = np.divmod(np.arange(self._letters.shape[1]), _BITS)
        bits = np.uint64(1) << bit_offsets.astype(np.uint64)
        for letters in self._letters:
            bitsets = np.zeros(self._slice_shape, "<u8")
            np.add.at(bitsets, (letters, chunks), bits)
            yield bitsets

    def one_edit_from(self, query_slice: slice) -> np.ndarray:
        """Return, for each query word, a bitset of the words one substitution or insertion away.

        Three bitsets are updated while scanning the query word: words that match so far, words
        with one substitution, and words with one insertion, which are read one position ahead.
        """
        letters = self._letters[:-1, query_slice]
        substituted = np.zeros((letters.shape[1], self._slice_shape[1]), "<u8")
        exact, inserted = ~substituted, substituted.copy()
        for query_letters, (bitsets, next_bitsets) in zip(
            letters, pairwise(self.slices()), strict=True
        ):
            matching = bitsets[query_letters]
            inserted = (inserted | exact) & next_bitsets[query_letters]
            substituted = substituted & matching | exact
            exact &= matching
        return (substituted | inserted) & ~exact

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (lower, higher) indices of word pairs at edit distance 1. A pair may appear twice.

        A deletion is detected as an insertion in the opposite direction.
        """
        num_words = self._letters.shape[1]
        batch_size = max(1, _BITSET_WORDS_PER_BATCH // self._slice_shape[1])
        for start in range(0, num_words, batch_size):
            matches = self.one_edit_from(slice(start, start + batch_size))
            queries, chunks = np.nonzero(matches)
            bits = np.unpackbits(
                matches[queries, chunks].view(np.uint8), bitorder="little"
            )
            indices, bit_offsets = np.divmod(np.flatnonzero(bits), _BITS)
            pairs = np.sort(
                [start + queries[indices], _BITS * chunks[indices] + bit_offsets],
                axis=0,
            )
            yield tuple(pairs[:, pairs[1] < num_words])
