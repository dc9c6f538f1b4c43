"""Test the additive model and the quality classifier on held-out rows."""

import math
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import make_df
from townvoice.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from townvoice.llm.quality import (
    drop_low_quality,
    score_quality,
    text_features,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"
# Every third text is synthetic spam: a single repeated word.
ROWS = [
    (n, random_text(n, 30 + n) if n % 3 else "SPAM!! " * (30 + n)) for n in range(90)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(60)]


def reference_tree(rows: list[tuple], depth: int) -> dict[float, float]:
    """Map values to leaf weights by exhaustive split search on (value, residual, hessian) rows."""

    def node_stats(node_rows: list[tuple]) -> tuple[float, float]:
        return sum(row[1] for row in node_rows), sum(row[2] for row in node_rows) + 1

    if not (depth and rows):
        return {row[0]: node_stats(rows)[0] / node_stats(rows)[1] for row in rows}
    thresholds = sorted({row[0] for row in rows})
    splits = [
        ([r for r in rows if r[0] <= t], [r for r in rows if r[0] > t])
        for t in thresholds
    ]
    left, right = max(
        splits, key=lambda split: sum(g * g / h for g, h in map(node_stats, split))
    )
    return reference_tree(left, depth - 1) | reference_tree(right, depth - 1)


def test_boosting_and_scoring_match_reference():
    rng = np.random.default_rng(1)
    features = rng.integers(6, size=(120, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + 4 * rng.normal(size=120) > 6).astype(
        float
    )
    logits = [math.log((sum(labels) + 1) / (120 - sum(labels) + 1))] * 120
    for column in [*features.T] * 3:
        probs = [1 / (1 + math.exp(-logit)) for logit in logits]
        tree = reference_tree(
            [(v, y - p, p * (1 - p)) for v, y, p in zip(column, labels, probs)], 2
        )
        logits = [logit + 0.05 * tree[value] for logit, value in zip(logits, column)]
    model = fit_additive_model(features, labels, BoostingConfig(pairs=0, cycles=3))
    assert np.allclose(
        model.probabilities(features), 1 / (1 + np.exp(-np.array(logits)))
    )

    model = fit_additive_model(features, labels, BoostingConfig(cycles=3))
    for row, actual in zip(features + 0.5, model.probabilities(features + 0.5)):
        logit = model.intercept
        for term in model.terms:
            logit += term.table[*map(bisect_left, term.edges, row[[*term.features]])]
        assert actual == pytest.approx(1 / (1 + math.exp(-logit)))


def test_learning_interactions_requires_pairwise_terms():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=num_pairs)
        )
        return (
            model,
            ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean(),
        )

    (model, pairwise_accuracy), (_, baseline_accuracy) = fit_and_evaluate(
        1
    ), fit_and_evaluate(0)
    assert model.terms[-1].features == (1, 3)
    assert pairwise_accuracy > 0.95 and baseline_accuracy < 0.6
    restored = AdditiveModel.from_json(model.to_json())
    assert (restored.probabilities(features) == model.probabilities(features)).all()


def test_learns_non_monotonic_shape_function():
    features = np.column_stack([np.linspace(-3, 3, 2000), np.ones(2000)])
    model = fit_additive_model(features, (abs(features[:, 0]) < 1).astype(float))
    low, middle, high = model.probabilities(np.array([[-9, 1], [0, 1], [9, 1]]))
    assert low < 0.05 and middle > 0.95 and high < 0.05


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["a B a B.\na B a B.", None]))
    assert features["words"].tolist() == [8, 0]
    assert features["repeated_lines"].tolist() == [0.5, 0]
    assert features["repeated_1_grams"].tolist() == [5 / 8, 0]
    assert features["commonest_2_gram"].tolist() == [2 / 7, 0]
    assert features["upper_case_bytes"].tolist() == [4 / 18, 0]
    assert features["finished_lines"].tolist() == [1, 0]


def test_handles_edge_case_rows_and_labels(spark, no_shortcuts):
    trailing_spam_text = random_text(1, 2000) + " SPAM!!" * 200_000
    edge_cases = [
        (None, random_text(1, 50)),
        (100, None),
        (101, ""),
        (102, trailing_spam_text),
        ROWS[1],
        ROWS[1],
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [*LABEL_ROWS, (1, 1), (None, 0), (61, None), (999, 0)]
    )
    docs = documents(spark, ROWS + edge_cases)
    model = train_quality_model(docs, labels)
    scored = score_quality(docs, model).select("doc_id", "score").collect()
    scores = dict(scored)
    assert len(scored) == len(ROWS + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(60, 90))
    assert scores[100] == scores[101] and scores[102] < 0.5 < scores[None]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(row.score >= 0.5 for row in scored)


def test_training_respects_max_training_rows(spark):
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(90)])
    model = train_quality_model(
        documents(spark, ROWS * 2), labels, max_training_rows=20
    )
    assert model.intercept == pytest.approx(np.log(21))


def test_empty_inputs(spark):
    docs = documents(spark, ROWS[:2])
    empty_df = documents(spark, [])
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    assert [row.score for row in score_quality(docs, model).collect()] == [0.5, 0.5]
    model = train_quality_model(empty_df, make_df(spark, LABELS_SCHEMA, LABEL_ROWS))
    assert score_quality(empty_df, model).collect() == []
