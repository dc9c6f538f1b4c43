"""Test source mixing against targets computed by iteratively redistributing over-cap shares."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpus import blank_words, documents, random_text
from townvoice.llm.mixing import MixConfig, mix_sources, plan_mix

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig((5, 2, 1), volume=1.5, max_epochs=2)


def corpus():
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["B", "B", "a", "￿", "😀", "😀", "", None]
    rows = [
        (n, random_text(n, rng.randint(1, 90)), rng.choice(sources)) for n in range(600)
    ]
    edge_cases = [
        (700, None, "silent"),
        (701, " \t", "silent"),
        (None, "no\xa0id\vhere", "a"),
    ]
    return [
        *rows,
        *edge_cases,
        (702, random_text(0, 20_000), "long"),
        *[(703, "same old row", "hot")] * 300,
    ]


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(sources, cycle(RECIPE.weights)))
    targets = {}
    while True:
        unit_share = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if weight * unit_share > 2 * sizes[name]
        ]
        if not capped:
            return targets | {
                name: weight * unit_share for name, weight in weights.items()
            }
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_plan_meets_targets_and_mix_matches_plan(spark, no_shortcuts):
    rows = corpus()
    sizes = Counter()
    by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(blank_words(text))
    plan = plan_mix(documents(spark, rows, SOURCE_DOCS_SCHEMA), RECIPE).collect()
    for row in plan:
        by_source[row.source].append(row)
    assert len(plan) == len(rows)
    for source, target in reference_source_targets(sizes).items():
        source_rows = by_source[source]
        sampling_rate = target / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        sampled_words = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_words - target) <= max(row.size for row in source_rows)

    shuffled_df = documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5)
    mixed_df = mix_sources(shuffled_df, RECIPE)
    assert mixed_df.columns == shuffled_df.columns
    actual = mixed_df.select("doc_id", "text", "source").collect()
    assert set(map(tuple, actual)) <= set(rows)
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in actual) == planned_counts


def test_named_weights_with_volume_capped_by_max_epochs(spark):
    rows = [(1, "a b", "books"), (2, "c", None), (3, "d e f", "spam")]
    config = MixConfig({"books": 3, None: 1}, volume=10, max_epochs=3)
    mixed_df = mix_sources(documents(spark, rows, SOURCE_DOCS_SCHEMA), config)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 3, 2: 3}


def test_empty_input_and_invalid_config(spark):
    assert mix_sources(documents(spark, [], SOURCE_DOCS_SCHEMA), RECIPE).collect() == []
    with pytest.raises(ValueError):
        MixConfig((1, -1))
