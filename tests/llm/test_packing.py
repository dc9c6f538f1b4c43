"""Test that packing preserves tokens, respects capacity and uses a near-minimal sequence count."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sorted_tuples
from townvoice.llm import token_ids
from townvoice.llm.length_patterns import (
    best_fit_decreasing,
    exact_patterns,
    fit_repeats,
    plan_patterns,
)
from townvoice.llm.packing import pack_chunks

FRAGMENTS = [
    *"aJ.,'s9 \n\v\x1c\xa0\u2003\u0301\u030c\u0338=ΣİÉ😀",
    "<|endoftext|>",
    "w" * 50,
]


def reference_chunks(doc_id: int | None, ids: list[int], size: int) -> list[tuple]:
    ids = np.array([*ids, 0], "<u4")
    chunks = [(start, ids[start : start + size]) for start in range(0, len(ids), size)]
    return [
        (doc_id, n, start, len(chunk), chunk.tobytes())
        for n, (start, chunk) in enumerate(chunks)
    ]


def validate_and_count_sequences(rows, capacity: int) -> int:
    """Count sequences, asserting that chunks are contiguous from offset 0 and fit in `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_covers_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for lengths, repeats in plan_patterns(histogram):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= len(counts)
        np.add.at(packed_counts, list(lengths.elements()), repeats)
    assert packed_counts.tolist() == histogram.tolist()

    candidates = [0, *np.flatnonzero(histogram)]
    triples = [
        (a, b, c)
        for a in candidates
        for b in candidates
        for c in candidates
        if a >= b >= c
    ]
    exact_fits = [triple for triple in triples if sum(triple) == len(counts)]
    assert sorted(map(tuple, exact_patterns(histogram).T)) == exact_fits


def test_fit_satisfies_least_squares_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(0, 1000, 32)])
    patterns = exact_patterns(histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=33) for pattern in patterns.T]
    ).T
    repeats = fit_repeats(patterns, histogram)
    gradient = packing_matrix.T @ (
        np.linspace(0, 1, 33) ** 2 * (packing_matrix @ repeats - histogram)
    )
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and abs(gradient[repeats > 0]).max() < 1e-3
    )


def test_patterns_use_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert sum(pattern.repeats for pattern in best_fit_decreasing(histogram)) == 700
    assert plan_patterns(histogram) == [(Counter([4, 3, 3]), 600)]


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [(n % 7 + 1, n, "old") for n in range(50)]
    schema = "length int, n int, offset string"
    chunks_df, reversed_df = (
        documents(spark, data, schema) for data in (rows, rows[::-1])
    )
    packed = [
        pack_chunks(df, 8).drop("tags")
        for df in (chunks_df, reversed_df.repartition(5))
    ]
    assert packed[0].columns == [*chunks_df.drop("tags").columns, "sequence_id"]
    assert sorted_tuples(packed[0].collect()) == sorted_tuples(packed[1].collect())
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="from 1 to 8"):
            pack_chunks(documents(spark, [(length, 0, "")], schema), 8)
