"""Tests that the sketch has no false negatives and exactly the duplicate passages are removed."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    blank_words,
    documents,
    id_order,
    sorted_tuples,
    random_text,
    windows,
)
from tests.support import physical_plan
from townvoice.llm.arrays import sizes_to_offsets, splitmix64
from townvoice.llm.count_min import CountMin, pack_lists, unpack_lists
from townvoice.llm.merge_tree import MergeTree
from townvoice.llm.substring_dedup import SizingConfig, drop_repeated_passages


def reference_substring_dedup(rows, window_size):
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for window in windows(blank_words(text), window_size):
            first_seen.setdefault(window, id_order(doc_id))
    for doc_id, text in rows:
        words = blank_words(text)
        duplicate_starts = [
            i
            for i, w in enumerate(windows(words, window_size))
            if first_seen[w] < id_order(doc_id)
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, retained_words, len(words), len(removed_indices)


@settings(deadline=None)
@given(
    st.one_of(
        st.lists(st.lists(st.integers(0, 2**n - 1)).map(sorted)) for n in (28, 56)
    )
)
def test_pack_lists_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, lists)))
    unpacked, unpacked_offsets = unpack_lists(pack_lists(values, offsets))
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    partitions = [
        np.r_[0:20_000, [7] * 1000],
        np.r_[19_900:40_000],
        np.r_[40_000:60_000, 5],
    ]
    sketch = CountMin.with_width(8 * 60_000, depth=2, min_slices=4)
    partial_counts = [sketch.count(splitmix64(partition)) for partition in partitions]
    slices = partial_counts[0][0]
    assert len(slices) >= 8
    merged = [
        sketch.merge(pa.array([c[i] for _, c in partial_counts]))
        for i in range(len(slices))
    ]
    is_duplicate = np.bincount(np.concatenate(partitions)) > 1
    for partition_id, partition in enumerate(partitions):
        response = pa.array([responses[partition_id] for responses in merged])
        candidates = sketch.repeated(splitmix64(partition), slices, response)
        assert set(np.flatnonzero(is_duplicate[partition])) <= set(candidates)
        assert (~is_duplicate[partition[candidates]]).sum() < 0.02 * len(partition)


@pytest.mark.parametrize(
    "sizing",
    [
        SizingConfig(),
        SizingConfig(20_000, counters_per_word=0.01, depth=3),
        SizingConfig(fan_bits=2),
    ],
)
def test_results_match_reference_for_any_sketch_sizing(spark, no_shortcuts, sizing):
    passage = random_text(1000, 20)
    rows = [(n, random_text(n, n % 70, vocabulary=3)) for n in range(120)]
    rows += [
        (900 - n, f"{random_text(n, n % 9)}\t{passage}\r\n{random_text(-n, n % 4)} é")
        for n in range(80)
    ]
    rows += [
        (None, passage),
        (None, "only here " * 9),
        (-5, None),
        (200, ""),
        (201, " \n "),
    ]
    rows += [
        (202, passage.upper()),
        (203, f"{random_text(5, 100_000)} {passage}"),
        (204, random_text(5, 7)),
    ]
    rows += [(205, random_text(6, 30))] * 150 + [
        (205, random_text(6, 31)),
        (206, "loop " * 500),
    ]
    deduped_rows = drop_repeated_passages(documents(spark, rows), 8, sizing).collect()
    actual = [
        (r.doc_id, blank_words(r.text), r.n_words, r.n_removed) for r in deduped_rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_substring_dedup(rows, 8))


@given(st.integers(1, 2**40), st.integers(1, 12))
def test_merge_tree_fan_out_is_bounded_at_every_level(num_slices, fan_bits):
    shifts = MergeTree(num_slices, fan_bits, 1).shifts
    assert shifts[-1] == 0 and (num_slices - 1) >> shifts[0] < 2**fan_bits
    assert all(0 < step <= fan_bits for step in -np.diff(shifts))


def test_messages_per_partition_do_not_exceed_fan_out(spark, monkeypatch):
    original_exchange = MergeTree.exchange
    message_dfs = []

    def spy_exchange(tree, messages_df, *steps):
        message_dfs.append(messages_df)
        return original_exchange(tree, messages_df, *steps)

    monkeypatch.setattr(MergeTree, "exchange", spy_exchange)
    docs_df = documents(spark, [(n, random_text(n // 2, 100)) for n in range(100)])
    drop_repeated_passages(docs_df, 8, SizingConfig(part_bytes=2000, fan_bits=3))
    max_counts = [
        df.groupBy("part").count().agg({"count": "max"}).first()[0]
        for df in message_dfs
    ]
    assert len(max_counts) == 2 and max(max_counts) <= 2**3


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c"),
        (2, " Title\n\na  b\nc then\tmore\n"),
        (3, "x a b c"),
        (4, "a b c "),
    ]
    deduped_rows = sorted(drop_repeated_passages(documents(spark, rows), 3).collect())
    assert [row.text for row in deduped_rows] == [
        "a b c",
        " Title\n\nthen\tmore\n",
        "x ",
        "",
    ]


def test_all_passes_reuse_one_text_shuffle(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    deduped_df = drop_repeated_passages(
        documents(spark, [(n, random_text(0, 60)) for n in range(9)])
    )
    deduped_df.collect()
    plan = physical_plan(deduped_df).partition("Initial Plan")[0]
    assert (plan.count("ReusedExchange"), plan.count("ENSURE_REQUIREMENTS")) == (2, 2)


def test_handles_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
