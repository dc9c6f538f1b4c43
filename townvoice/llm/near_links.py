"""Task-local near-duplicate detection within a tile.

A tile is a bounded subset of one LSH bucket, made up of one or two blocks. Each row has a ``node``,
the node's currently known ``component``, a ``block`` and the signature's ``bands``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from townvoice.llm import arrays
from townvoice.llm.prob_minhash import Shingles

# Four 16-bit registers form one band, so a band doubles as its 64-bit bucket key. Registers are
# hashed with their index, so keys from different bands collide only by chance.
BAND_REGISTERS = 4

_ROUNDING_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near duplicates if the probability Jaccard similarity of their shingles is at least
    `threshold`. A text is a candidate only if it shares a bucket with others in at least
    `min_bands` of its `bands`. With the defaults, the false negative rate is about 1 in 70,000
    pairs at the threshold and negligible from 0.85 up. A lower threshold needs more bands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    min_bands: int = 3

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return BAND_REGISTERS * self.bands

    @property
    def min_agreement(self) -> float:
        """The minimum matching registers: five standard deviations below the mean at `threshold`."""
        expected = self.threshold * self.registers
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))

    def sign(self, texts: pa.Array) -> pa.ListArray:
        """Compute the LSH bands of each text's signature. A text with no words has no bands."""
        shingles = Shingles.of(texts, self.shingle_words)
        nonempty_indices = np.flatnonzero(np.diff(shingles.bounds))
        bands = (
            shingles.signatures(self.registers)[nonempty_indices].view(np.int64).ravel()
        )
        return arrays.to_list_array(
            pa.array(bands), np.repeat(nonempty_indices, self.bands), len(texts)
        )


class _Tiles:
    """A record batch that is sorted by tile and contains only complete tiles."""

    def __init__(self, rows: pa.RecordBatch, likeness: SimilarityConfig):
        self.rows, self.likeness = rows, likeness
        self.bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
        self.components = rows["component"].dictionary_encode().indices.to_numpy()
        self.blocks = rows["block"].to_numpy()
        _, self.low_block, self.high_block = _tile_fields(rows)

    def __iter__(self) -> Iterator[slice]:
        for start, size in zip(*arrays.find_runs(*_tile_fields(self.rows))):
            if size > 1:
                yield slice(start, start + size)

    def likely_pairs(self, tile: slice) -> np.ndarray:
        """Return a mask of cross-component pairs that share a band and match in enough registers."""
        bands = self.bands[tile]
        components = self.components[tile]
        blocks = self.blocks[tile]
        candidate_mask = np.triu(components[:, None] != components)
        if self.low_block[tile.start] != self.high_block[tile.start]:
            candidate_mask &= blocks[:, None] != blocks
        left_idx, right_idx = np.nonzero(candidate_mask)
        for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            pairs = tuple(
                idx[start : start + _PAIR_BATCH_SIZE] for idx in (left_idx, right_idx)
            )
            band_diff = bands[pairs[0]] ^ bands[pairs[1]]
            matching_registers = np.count_nonzero(
                band_diff.view(np.uint16) == 0, axis=1
            )
            is_similar = matching_registers >= self.likeness.min_agreement
            candidate_mask[pairs] = is_similar & ~band_diff.all(axis=1)
        return candidate_mask


def _tile_fields(rows: pa.RecordBatch) -> list[np.ndarray]:
    return [field.to_numpy() for field in rows["tile"].flatten()]


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[_Tiles]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = arrays.find_runs(*_tile_fields(rows))[0][-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield _Tiles(rows[:last_tile_start], likeness)
    yield from (_Tiles(rows, likeness) for rows in pending)


def screen(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter to rows with a candidate match in their tile, so only their texts need be fetched."""
    for tiles in _iter_complete_tiles(batches, likeness):
        has_candidate = np.zeros(len(tiles.rows), bool)
        for tile in tiles:
            candidate_mask = tiles.likely_pairs(tile)
            has_candidate[tile] = candidate_mask.any(axis=0) | candidate_mask.any(
                axis=1
            )
        yield tiles.rows.filter(has_candidate).drop_columns("bands")


def _spanning_edges(
    shingles: Shingles,
    candidate_mask: np.ndarray,
    components: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield verified edges that merge a tile's components, skipping pairs already connected."""
    for left in np.flatnonzero(candidate_mask.any(axis=1))[::-1]:
        candidates = np.flatnonzero(candidate_mask[left])
        is_pruned = False
        while len(candidates := candidates[components[candidates] != components[left]]):
            right, candidates = candidates[0], candidates[1:]
            if (similarity := shingles.similarity(left, right)) >= threshold:
                components = np.where(
                    components == components[right], components[left], components
                )
                yield left, right, similarity
            elif len(candidates) and not is_pruned:
                upper_bounds = shingles.similarity_bounds(left, candidates)
                candidates = candidates[upper_bounds >= threshold]
                is_pruned = True


def verify(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the ``text`` of candidate pairs and emit a spanning forest for each tile.

    Each tile yields fewer edges than it has rows, with the same connectivity as all verified pairs.
    """
    for tiles in _iter_complete_tiles(batches, likeness):
        edges = []
        for tile in tiles:
            candidate_mask = tiles.likely_pairs(tile)
            if candidate_mask.any():
                shingles = Shingles.of(tiles.rows["text"][tile], likeness.shingle_words)
                threshold = likeness.threshold - _ROUNDING_TOLERANCE
                tile_edges = _spanning_edges(
                    shingles, candidate_mask, tiles.components[tile], threshold
                )
                edges += [
                    (tile.start + a, tile.start + b, score)
                    for a, b, score in tile_edges
                ]
        *endpoints, similarities = np.array(edges, float).reshape(-1, 3).T
        nodes = (
            tiles.rows["node"].take(indices.astype(np.int64)) for indices in endpoints
        )
        yield pa.record_batch(
            [*nodes, similarities], ["source", "target", "similarity"]
        )
