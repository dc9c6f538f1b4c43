"""Test MinHash estimates and near-duplicate groups against exact pairwise similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ascii_lower,
    blank_words,
    documents,
    id_order,
    sorted_tuples,
    random_text,
    windows,
)
from townvoice.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from townvoice.llm.prob_minhash import Shingles

SMALL_TEXTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=30).map(" ".join)


def shingle_counts(text, size=5):
    words = blank_words(ascii_lower(text or ""))
    return Counter(windows(words, min(size, len(words))) if words else [])


def probability_jaccard(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(a / weight_x, b / weight_y) for (a, b), n in weights.items())
        for (weight_x, weight_y), count in weights.items()
        if weight_x and weight_y
    )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def corpus():
    chain = random_text(3, 400).split()
    template = random_text(4, 100)
    texts = [edited(random_text(1, 150), n, n % 5) for n in range(90)]
    texts += [" ".join(chain[7 * n : 7 * n + 100]) for n in range(30)]
    texts += [f"{template} {random_text(100 + n, 16)}" for n in range(25)]
    texts += [random_text(200 + n, 40) for n in range(20)] + [random_text(2, 60)] * 80
    texts += [
        random_text(5, 84),
        random_text(5, 104),
        random_text(6, 83),
        random_text(6, 104),
    ]
    texts += [f"{'spam ' * 300}{random_text(n, 12)}" for n in (7, 8)]
    texts += [
        None,
        "",
        " ",
        "\n",
        "Two words",
        "two\n WORDS",
        "two, words",
        "two words more",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, random_text(2, 60)),
        (None, "nameless"),
    ]


def reference_duplicate_groups(rows):
    shingles = {text or "": shingle_counts(text) for _, text in rows}
    groups = {text: {text} for text in shingles}
    for left, right in combinations(shingles, 2):
        is_candidate = (
            right not in groups[left] and shingles[left].keys() & shingles[right].keys()
        )
        if (
            is_candidate
            and probability_jaccard(shingles[left], shingles[right]) >= 0.8 - 1e-9
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in groups[text or ""]
        ]
        yield doc_id, min(ids, key=id_order), len(ids)


@settings(deadline=None)
@given(SMALL_TEXTS, SMALL_TEXTS)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    shingles = Shingles.of(pa.array([left, right]), 2)
    expected = probability_jaccard(shingle_counts(left, 2), shingle_counts(right, 2))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert shingles.similarity_bounds(0, np.array([1]))[0] >= expected - 1e-12


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a b", "a b b b"),
        ("a " * 50 + "b c d", "a " * 9 + "e"),
        (random_text(1, 3000), random_text(1, 2000)),
    ],
)
def test_signature_match_rate_estimates_similarity(texts):
    left, right = Shingles.of(pa.array(texts), 1).signatures(8192)
    expected = probability_jaccard(*(shingle_counts(text, 1) for text in texts))
    assert (left == right).mean() == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = [random_text(1, 900), "tiny", None, random_text(2, 30)]
    batched = Shingles.of(pa.array(texts), 5).signatures(128)
    unbatched = [
        Shingles.of(pa.array([text], pa.string()), 5).signatures(128)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


@pytest.mark.parametrize("block_texts", [512, 4])
def test_groups_match_reference_for_any_block_size(spark, no_shortcuts, block_texts):
    rows = corpus()
    actual = near_duplicate_groups(
        documents(spark, rows), block_texts=block_texts
    ).collect()
    assert sorted_tuples(row[:3] for row in actual) == sorted_tuples(
        reference_duplicate_groups(rows)
    )

    texts = {doc_id: text or "" for doc_id, text in rows if doc_id is not None}
    groups = {row.doc_id: row.group_id for row in actual}
    for row in (row for row in actual if row.doc_id is not None):
        doc_text = texts[row.doc_id]
        first_id = min(doc_id for doc_id, text in texts.items() if text == doc_text)
        other_texts = {
            text for doc_id, text in texts.items() if groups[doc_id] == row.group_id
        } - {doc_text}
        if first_id < row.doc_id:
            assert (row.partner_id, row.similarity) == (first_id, 1)
        elif other_texts:
            partner_text = texts[row.partner_id]
            assert partner_text in other_texts and row.similarity >= 0.8
            assert row.similarity == pytest.approx(
                probability_jaccard(
                    shingle_counts(doc_text), shingle_counts(partner_text)
                )
            )
        else:
            assert row.partner_id is row.similarity is None


def test_keeps_one_unmodified_row_per_group(spark):
    long_text = random_text(9, 100_000)
    rows = [
        (5, long_text),
        (4, edited(long_text, 1, 500)),
        (6, f"{long_text[:200_000]} {random_text(8, 60_000)}"),
    ]
    rows += [
        (1, "same"),
        (1, "same"),
        (2, "Same "),
        (None, "same"),
        (None, None),
        (1, "other"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[1], rows[2], (1, "same"), (None, None), (1, "other")]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
