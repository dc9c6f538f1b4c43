"""Vectorized word splitting and hashing for batches of texts within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from townvoice.llm import arrays
from townvoice.llm.arrays import GOLDEN_GAMMA, splitmix64

BATCH_BYTES = 1 << 20

# Each alphabet is a lookup table of the UTF-8 bytes allowed in a word. All exclude the newline.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices that group texts into batches of about `batch_bytes`, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, count in zip(
        *arrays.find_runs(arrays.sizes_to_offsets(sizes)[:-1] // batch_bytes)
    ):
        yield slice(int(start), int(start + count))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to the ``text`` column as an Arrow UDF, in batches of about `batch_bytes`.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in text_batch_slices(texts, batch_bytes)]
        )

    return arrow_udf(apply_in_batches, result_type)(
        make_valid_utf8(col("text").cast("string"))
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges and indexed across the whole batch."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split texts into maximal runs of `alphabet` bytes. `lower` lowercases ASCII first.

        Each text in `data` is terminated by a newline, so no word can span two texts.
        """
        texts = texts.cast(pa.binary()).fill_null(b"")
        joined, text_bounds = arrays.from_binary_array(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        data = joined.tobytes().lower() if lower else joined.tobytes()
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(
            np.frombuffer(data, np.uint8),
            text_bounds,
            boundaries[::2],
            boundaries[1::2],
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of lowercased ASCII letters, digits and non-ASCII characters."""
        return cls.of(texts, ALPHANUMERIC, lower=True)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.sizes_to_parent_indices(self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return arrays.to_binary_array(self.data, offsets).take(
            np.arange(0, 2 * len(self), 2)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        (key,) = arrays.random_keys(seed, 1)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = splitmix64(
            (uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]) ^ key
        )

        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * arrays.ranges(1, extra_blocks)
        blocks = uint64_view[self.starts[word_indices] + offsets]
        blocks &= _PREFIX_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            splitmix64(blocks ^ splitmix64(offsets.view(np.uint64) + key)),
        )
        return splitmix64(hashes + sizes.view(np.uint64))

    def windows(
        self, size: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of every sliding window of `size` words within a text.

        With `whole_if_short`, a text with at least one but fewer than `size` words is one window.
        """
        sizes = np.clip(self.counts, 1 if whole_if_short else size, size)
        counts = np.maximum(self.counts - sizes + 1, 0)
        starts = arrays.ranges(self.bounds[:-1], counts)
        return starts, starts + np.repeat(sizes, counts)


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash of each word range, at a cost independent of its length."""
    count = len(word_hashes)
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(
        word_hashes * np.cumprod(np.full(count, GOLDEN_GAMMA, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(count, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64))
    return splitmix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )
