"""Test benchmark contamination detection against a brute-force n-gram search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    normalized_words,
    sorted_tuples,
    random_text,
    windows,
)
from tests.support import make_df
from townvoice.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from townvoice.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK = [
    (2, random_text(1, 30)),
    (10, random_text(1, 15)),
    (10, random_text(2, 13)),
    (3, "Déjà vu, ENCORE"),
    (4, "lonely"),
    (None, random_text(3, 14)),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (
        1,
        f"{random_text(7, 40)} {random_text(1, 30).upper().replace(' ', '--')} {random_text(8, 9)}",
    ),
    (2, f"{random_text(2, 13)} {random_text(9, 247)}"),
    (3, f"{random_text(2, 13)} {random_text(9, 248)}"),
    (4, random_text(2, 12)),
    (5, random_text(2, 13).split()[-1]),
    (6, "déjà VU encore; DÉJÀ vu encore. Lonely"),
    (6, "déjà VU encore; DÉJÀ vu encore. Lonely"),
    (None, random_text(3, 14)),
    (7, None),
    (8, ""),
    (9, f"{random_text(11, 200_000)} {random_text(1, 30)}"),
]


def reference_contamination(doc_id, text):
    words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = normalized_words(item_text)
        size = min(len(item_words), 13)
        item_ngrams = set(windows(item_words, size)) if item_words else set()
        for start, ngram in enumerate(windows(words, size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    bounds = sorted(hit_positions ^ {position + 1 for position in hit_positions})
    spans = [*zip(bounds[::2], bounds[1::2])]
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return doc_id, len(words), spans, len(hit_positions), item_ids, contaminated


@settings(deadline=None)
@given(st.data(), st.integers(1, 7))
def test_finds_all_pattern_occurrences(data, length):
    symbols = data.draw(st.lists(st.integers(0, 2), min_size=length, max_size=20))
    text = data.draw(st.lists(st.integers(-1, 2), max_size=40)) * 9
    ends = np.arange(length, len(symbols) + 1)
    matcher, pattern_ids = WuManber.build(np.array(symbols), ends, length)
    patterns = dict(zip(windows(symbols, length), pattern_ids.tolist(), strict=True))
    expected = [
        (i, patterns[w]) for i, w in enumerate(windows(text, length)) if w in patterns
    ]
    assert sorted(zip(*matcher.find(np.array(text, int)), strict=True)) == expected


def test_shifts_skip_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher, _ = WuManber.build(rng.integers(500, size=3000), np.arange(13, 3001), 13)
    assert len(matcher.possible_ends(rng.integers(500, size=100_000))) < 2000


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_matches_reference_for_any_broadcast_size(spark, no_shortcuts, broadcast_bytes):
    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    benchmark = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
    result = find_contamination(documents(spark, ROWS), benchmark, rule).collect()
    actual = [(*row[:2], [*map(tuple, row.hit_spans)], *row[3:]) for row in result]
    assert sorted_tuples(actual) == sorted_tuples(
        reference_contamination(*row) for row in ROWS
    )
    by_id = {row.doc_id: row for row in result}
    assert (by_id[2].contaminated, by_id[3].contaminated) == (True, False)
    assert by_id[1].item_ids == ["10", "2"]
    assert list(map(tuple, by_id[6].hit_spans)) == [(0, 3), (6, 7)]


def test_preserves_uncontaminated_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == [
        3,
        4,
        5,
        7,
        8,
        9,
    ]


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ROWS[:3]), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 3
    )
