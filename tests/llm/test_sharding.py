"""Tests for sharding by a deterministic permutation of row indices."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, documents, sorted_tuples, random_text
from tests.support import make_df
from townvoice.llm.sharding import FeistelPermutation, assign_shards, write_shards


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-5, 2**64))
def test_permutation_is_bijective_and_round_trips_for_any_size(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == indices.tolist()
    assert permutation.backward(positions).tolist() == indices.tolist()


def reference_feistel_position(index: int, size: int, seed: int) -> int:
    """Apply eight Feistel rounds in pure Python, cycle-walking until the result is in range."""

    def mix64(value: int) -> int:
        value %= 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    half_modulus = 2
    while half_modulus * half_modulus < size:
        half_modulus *= 2
    left, right = divmod(index, half_modulus)
    for round_number in range(1, 9):
        round_key = mix64(mix64(seed) + round_number * 0x9E3779B97F4A7C15)
        left, right = right, left ^ mix64(right ^ round_key) % half_modulus
    index = right * half_modulus + left
    return index if index < size else reference_feistel_position(index, size, seed)


def test_positions_are_uncorrelated_across_neighbours_and_seeds_in_large_domain():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(3 * 10**12, seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices[1:], first[1:], first[:-1], second[1:]])
    assert abs(correlations - np.eye(4)).max() < 0.03
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


def test_shard_assignment_depends_on_row_index_not_partitioning(spark, no_shortcuts):
    rows = [(3 * n, random_text(n, 5)) for n in range(60)] + [(500, "repeated")] * 40
    rows += [(None, "a"), (None, None), (600, ""), (601, random_text(0, 100_000))]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df, 7, seed=3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    actual = sharded_df.select("doc_id", "text", "slot", "shard").collect()
    assert sorted_tuples(row[:2] for row in actual) == sorted_tuples(rows)
    assert sorted(row[2:] for row in actual) == [divmod(n, 7) for n in range(len(rows))]

    positions = [reference_feistel_position(index, len(rows), 3) for index in range(60)]
    assignments = {row.doc_id: row[2:] for row in actual}
    assert [assignments[3 * n] for n in range(60)] == [
        divmod(position, 7) for position in positions
    ]
    resharded_df = assign_shards(documents(spark, rows[::-1]).repartition(5), 7, seed=3)
    assert sorted_tuples(
        resharded_df.select("doc_id", "text", "slot", "shard").collect()
    ) == sorted_tuples(actual)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        make_df(spark, DOCS_SCHEMA, [(n, "text") for n in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    files = sorted(tmp_path.glob("shards/shard=1/block=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["slot"].to_pylist()] == [
        *range(25)
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_shards_handle_column_name_collisions_and_empty_input(spark, tmp_path, count):
    rows = [(n, "text", "mine", "old", "old") for n in range(count)]
    docs_df = make_df(
        spark, f"{DOCS_SCHEMA}, block string, shard string, slot string", rows
    )
    write_shards(assign_shards(docs_df, 1), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "block", "shard", "slot"
    )
    assert sorted_tuples(written_df.collect()) == [
        ("mine", 0, slot) for slot in range(count)
    ]


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
