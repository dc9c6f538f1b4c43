"""Tests for word tokenization, hashing and prefix sums over rows."""

from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import blank_words, normalized_words, sorted_tuples, windows
from tests.support import make_df
from townvoice.llm.rows import row_fingerprint, with_prefix_sums
from townvoice.llm.words import Words, text_batch_slices, window_hashes

TEXTS = st.lists(st.none() | st.text("aB9 \n\t.\x00é\xa0😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    for tokenize, reference_tokenize in (
        (Words.of, blank_words),
        (Words.normalized, normalized_words),
    ):
        words, expected = tokenize(array), [reference_tokenize(text) for text in texts]
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spellings().to_pylist() == [
            w.encode() for tokens in expected for w in tokens
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "a\0", "b", "x" * 8, "x" * 9, "x" * 20 + "y"]))
    )
)
def test_window_hashes_are_equal_iff_windows_are_equal(texts):
    words = Words.of(pa.array(map(" ".join, texts), pa.string()))
    hashes = window_hashes(words.hashes(), *words.windows(3)).tolist()
    expected = [window for text in texts for window in windows(text, 3)]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_batches_contain_each_text_once_without_splitting():
    texts = pa.array(["a" * 30, None, "", "b" * 500, "c", "d" * 99])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in text_batch_slices(texts, 100)
    ] == [
        ["a" * 30, None, "", "b" * 500],
        ["c", "d" * 99],
    ]


def test_row_fingerprint_distinguishes_null_positions(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("x", None)]
    )
    assert df.select(row_fingerprint(df)).distinct().count() == 3


def test_prefix_sums_span_range_partitions_with_skew_and_ties(spark, no_shortcuts):
    rows = [("hot", n % 7, n % 7) for n in range(300)] + [
        (None, 1, 5),
        (None, 2, 6),
        ("b", 0, 1),
    ]
    expected, running_totals = [], defaultdict(int)
    for group, sort_key, amount in sorted(rows, key=lambda row: row[1]):
        expected.append((group, sort_key, amount, running_totals[group]))
        running_totals[group] += amount
    df = make_df(spark, "group string, place long, amount long", rows)
    prefix_sums_df = with_prefix_sums(
        df, ["place"], within="group", before=col("amount")
    )
    assert sorted_tuples(prefix_sums_df.collect()) == sorted_tuples(expected)
