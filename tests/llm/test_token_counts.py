"""Tests that token counts from the shared trie match a reference segmentation of each full text."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array, string
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sorted_tuples
from townvoice.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    token_counts,
)

SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "▁a": -3.5,
    "ab": -4,
    "▁abab": -9,
    "b▁b": -1,
    "é": -5,
}


def segment(text, scores, byte_fallback=True):
    text = f" {text}".replace(" ", "▁") if text else ""
    best = [(0, 0)]
    for end, character in enumerate(text, 1):
        unknown_token_count = len(character.encode()) if byte_fallback else 1
        candidates = [
            (best[-1][0] + 10 - min(scores.values()), best[-1][1] + unknown_token_count)
        ]
        for start in range(max(0, end - 5), end):
            if text[start:end] in scores:
                candidates.append(
                    (best[start][0] - scores[text[start:end]], best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=5), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.none() | st.text("aab ▁é\n😀", max_size=30), min_size=1, max_size=8),
    st.booleans(),
    st.integers(1, 4),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, texts, byte_fallback, word_threshold
):
    with patch("townvoice.llm.token_counts._FEW_WORDS", word_threshold):
        counts = token_counts(
            array(texts, string()), UnigramVocabulary.of(scores, byte_fallback)
        )
    assert counts.to_pylist() == [
        segment(text, scores, byte_fallback) for text in texts
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "abab b😀"),
        (3, "a"),
        (3, "a"),
        (4, "ab" * 100_000),
    ]
    rows += [(5, "abab ba é " * 20_000)]
    vocabulary = UnigramVocabulary.of(SCORES)
    actual = (
        count_tokens(documents(spark, rows), vocabulary)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, segment(text, SCORES)) for doc_id, text in rows
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(x'61ff') AS text")
    assert count_tokens(invalid_utf8_df, vocabulary).select("n_tokens").first()[0] == 4
