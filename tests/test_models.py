"""Tests for trained models: train/test splits, feature leakage and prediction quality."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import connect_duckdb, make_df, collect_sorted
from townvoice.jobs import training
from townvoice.models.category import suggest_categories

TRAIN_FILTER = "date < DATE '2023-01-01'"
RATED_REVIEW_FILTER = (
    "user_id IS NOT NULL AND r.business_id IS NOT NULL AND stars IS NOT NULL"
)


def split(data_dir: str, row_filter: str, train_condition: str):
    """Split the deduplicated reviews and their embeddings into training and held-out sets."""
    base_query = f"""FROM (SELECT DISTINCT * FROM reviews) r LEFT JOIN review_vectors USING (review_id)
        SELECT r.*, embedding WHERE {row_filter} AND ({train_condition} AND {TRAIN_FILTER}) IS"""
    queries = (
        f"{base_query} {truth_value} ORDER BY review_id"
        for truth_value in ("TRUE", "NOT TRUE")
    )
    return [connect_duckdb(data_dir).sql(query).to_arrow_table() for query in queries]


def predict(
    spark,
    plan,
    data_dir: str,
    held_out,
    feature_columns: list[str],
    prediction_column: str,
):
    """Run a plan and check that it covers the held-out rows and depends only on `feature_columns`."""
    predictions = plan(spark, data_dir).toArrow().sort_by("review_id")
    assert predictions["review_id"].to_pylist() == held_out["review_id"].to_pylist()
    outputs_by_features = defaultdict(set)
    for features, prediction in zip(
        held_out.select(feature_columns).to_pylist(),
        predictions[prediction_column],
        strict=True,
    ):
        outputs_by_features[repr(features)].add(repr(prediction.as_py()))
    assert predictions[prediction_column].null_count == 0 and all(
        len(outputs) == 1 for outputs in outputs_by_features.values()
    )
    return predictions


def relative_rmse(predictions, train_data) -> float:
    stars = predictions["stars"].to_numpy()
    predicted = predictions["predicted_stars"].to_numpy()
    assert predicted.min() >= 1 and predicted.max() <= 5
    train_mean = train_data["stars"].to_numpy().mean()
    return np.sqrt(
        np.nanmean((predicted - stars) ** 2) / np.nanmean((train_mean - stars) ** 2)
    )


@pytest.fixture(params=["odd", "learnable"])
def case(request, odd_dir, data_root) -> tuple[str, bool]:
    """Return a data directory and whether it has learnable signal; the edge-case tables are random."""
    return (
        (odd_dir, False) if request.param == "odd" else (str(data_root / "sf0.1"), True)
    )


def test_category_suggestions_do_not_leak_own_label(spark):
    vectors = [
        ("a", [1.0, 0.0]),
        ("b", [0.0, 1.0]),
        ("c", [0.0, 1.0]),
        ("d", [1.0, 0.0]),
    ]

    def get_suggestions(**categories: str | None) -> list[str | None]:
        listings = [
            {"business_id": key, "categories": text} for key, text in categories.items()
        ]
        tables = make_df(spark, "businesses", listings), make_df(
            spark, "business_vectors", vectors
        )
        return [
            suggested for *_, suggested in collect_sorted(suggest_categories(*tables))
        ]

    assert get_suggestions(a="Inns", b="Bars", c=" Bars, Inns", d="") == [
        "Bars"
    ] * 3 + ["Inns"]
    assert get_suggestions(a="Inns", b=None) == [None, "Inns"]
