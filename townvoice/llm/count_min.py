"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

To distinguish rare items from repeated ones, a sketch needs more counters than there are items, so
its rows are split into slices. Each data partition sketches its own items and sends each slice's
sparse non-zero counters to the task that merges that slice. The task returns to each partition
those of its counters whose total is at least two. No machine ever holds the whole sketch, and
nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from townvoice.llm import arrays

MAX_SLICE_BITS = 23


def _code_byte_masks(max_length: int) -> np.ndarray:
    """Return a mask per varint length with 1 in each used byte. Prefers 32 bits for speed."""
    size = 4 if max_length <= 4 else 8
    return np.array([256**length // 255 for length in range(size + 1)], f"<u{size}")


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ascending lists of integers below ``2**56`` as delta-encoded varints."""
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[list_starts] = values[list_starts]
    masks = _code_byte_masks(math.ceil(int(deltas.max(initial=0)).bit_length() / 7))
    deltas, widths = deltas.astype(masks.dtype), np.ones(len(deltas), np.uint8)
    varints = deltas & 0x7F
    for byte in range(1, masks.itemsize):
        widths += deltas >= 1 << 7 * byte
        varints |= (deltas << byte) & (0x7F << 8 * byte)
    varints |= (masks >> 8 << 7)[widths]
    data = varints.view(np.uint8)[masks[widths].view(bool)]
    return arrays.to_binary_array(data, arrays.sizes_to_offsets(widths)[offsets]).cast(
        pa.binary()
    )


def unpack_lists(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_lists` into values and list offsets."""
    data, byte_offsets = arrays.from_binary_array(packed)
    varint_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    widths = np.diff(varint_offsets)
    masks = _code_byte_masks(widths.max(initial=0))
    padded = np.append(data, np.zeros(masks.itemsize, np.uint8))
    varints = np.ndarray(len(data), masks.dtype, padded, strides=(1,))[
        varint_offsets[:-1]
    ]
    varints &= masks[widths] * 0x7F
    deltas = sum(
        (varints & (0x7F << 8 * byte)) >> byte for byte in range(masks.itemsize)
    )
    prefix_sums = arrays.sizes_to_offsets(deltas)
    offsets = np.searchsorted(varint_offsets, byte_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: `depth` rows, each with `slices` slices of ``2**slice_bits`` counters."""

    depth: int
    slices: int
    slice_bits: int

    @classmethod
    def with_width(cls, width: float, depth: int, min_slices: int) -> "CountMin":
        """Create a sketch with at least `width` counters per row, sliced for parallel merging."""
        slice_bits = min(
            MAX_SLICE_BITS, max(0, int(width / min_slices).bit_length() - 1)
        )
        return cls(depth, max(1, math.ceil(width / 2**slice_bits)), slice_bits)

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        width = self.slices << self.slice_bits
        columns = arrays.splitmix64(hashes ^ arrays.random_keys(row, 1)) % width
        return columns.view(np.int64) + row * width

    def _sliced(self, cells: np.ndarray, shift: int) -> tuple[np.ndarray, pa.Array]:
        bits = self.slice_bits + shift
        cells = np.append(cells[:2], cells[2:][cells[2:] != cells[:-2]])
        starts, sizes = arrays.find_runs(cells >> bits)
        return cells[starts] >> bits, pack_lists(
            cells & (2**bits - 1), arrays.sizes_to_offsets(sizes)
        )

    def _joined(
        self, slice_ids: np.ndarray, counters: pa.Array, shift: int
    ) -> np.ndarray:
        local_cells, offsets = unpack_lists(counters)
        return (
            np.repeat(slice_ids << self.slice_bits + shift, np.diff(offsets))
            + local_cells
        )

    def count(self, hashes: np.ndarray, shift: int = 0) -> tuple[np.ndarray, pa.Array]:
        """Sketch `hashes` and return the ids and packed counters of the non-empty slices.

        Counts saturate at two: a counter is listed once for a count of one, and twice for more.
        With a `shift`, every ``2**shift`` slices are combined into one.
        """
        rows = [np.sort(self._cells(hashes, row)) for row in range(self.depth)]
        return self._sliced(np.concatenate(rows), shift)

    def add(
        self,
        slice_ids: np.ndarray,
        counters: pa.Array,
        coarse_shift: int,
        fine_shift: int,
    ) -> tuple[np.ndarray, pa.Array]:
        """Sum sketches sliced at `coarse_shift` and re-slice the result at `fine_shift`."""
        return self._sliced(
            np.sort(self._joined(slice_ids, counters, coarse_shift)), fine_shift
        )

    def hand_back(
        self,
        counters: pa.Array,
        slice_ids: np.ndarray,
        merged: pa.Array,
        coarse_shift: int,
        fine_shift: int,
    ) -> pa.Array:
        """Filter each sketch in one coarse slice to the counters `merge` kept from their sum."""
        cells, offsets = unpack_lists(counters)
        repeated_cells = self._joined(slice_ids, merged, fine_shift) & (
            2 ** (self.slice_bits + coarse_shift) - 1
        )
        is_repeated = pc.is_in(cells, pa.array(repeated_cells)).to_numpy(
            zero_copy_only=False
        )
        return pack_lists(
            cells[is_repeated], arrays.sizes_to_offsets(is_repeated)[offsets]
        )

    def merge(self, counters: pa.Array) -> pa.Array:
        """Sum one slice across sketches and keep each sketch's counters whose total exceeds one."""
        cells, offsets = unpack_lists(counters)
        totals = np.zeros(2**self.slice_bits, np.uint32)
        np.add.at(totals, cells, np.uint32(1))
        is_repeated = totals[cells] > 1
        return pack_lists(
            cells[is_repeated], arrays.sizes_to_offsets(is_repeated)[offsets]
        )

    def repeated(
        self,
        hashes: np.ndarray,
        slice_ids: np.ndarray,
        merged: pa.Array,
        shift: int = 0,
    ) -> np.ndarray:
        """Return the indices of items whose minimum counter exceeds one, given `merge`'s output.

        Counters can only overestimate, so there are no false negatives.
        """
        cells = self._joined(slice_ids, merged, shift)
        rows = cells // (self.slices << self.slice_bits)
        candidates = np.arange(len(hashes))
        for row in range(self.depth):
            is_repeated = pc.is_in(
                self._cells(hashes[candidates], row), pa.array(cells[rows == row])
            )
            candidates = candidates[is_repeated.to_numpy(zero_copy_only=False)]
        return candidates
