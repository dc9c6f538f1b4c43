"""Estimated index recall matches measured search recall, and tuning reaches the target recall."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import make_df, collect_sorted
from townvoice.jobs.indexes import read_cell_index, write_cell_index
from townvoice.operators.cell_index import (
    SearchBudget,
    approximate_neighbors,
    search_cells,
)
from townvoice.operators.recall import recall_curve, tune_search_params
from townvoice.operators.similarity import FilterConditions
from townvoice.sources.workspace import materialize

# Pure noise has no clusters, which is the worst case for an index.
STORED, ASKED = np.split(
    np.random.default_rng(0).normal(size=(6200, 48)).astype("f4"), [6000]
)
SCORES = ASKED.astype(float) @ STORED.astype(float).T


def make_vectors_df(spark, id_column: str, matrix: np.ndarray):
    rows = [
        (row_id, vector, f"town {row_id % 3}") for row_id, vector in enumerate(matrix)
    ]
    return make_df(
        spark, f"{id_column} long, embedding array<float>, city string", rows
    )


def count_true_positives(hits, scores: np.ndarray) -> np.ndarray:
    """Count how many of each query's true top 10 neighbors appear in `hits`."""
    thresholds = np.sort(scores)[:, -10]
    true_positives = np.zeros(len(scores))
    for query_id, _, hit_id, _ in hits.collect():
        true_positives[query_id] += scores[query_id, hit_id] >= thresholds[query_id]
    return true_positives


@pytest.fixture(scope="module")
def questions(spark):
    return materialize(make_vectors_df(spark, "query_id", ASKED))


@pytest.fixture(scope="module")
def index(spark, questions, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    write_cell_index(
        make_vectors_df(spark, "id", STORED),
        index_dir,
        questions.filter("query_id < 100"),
    )
    return read_cell_index(spark, index_dir)


@pytest.mark.parametrize("is_plain", [True, False])
def test_recall_curve_matches_measured_recall(request, questions, index, is_plain):
    conditions, scores = None, SCORES
    if not is_plain:
        request.getfixturevalue("no_shortcuts")
        index = replace(index, cells=index.cells.withColumn("spread", col("centre")))
        conditions = FilterConditions(equal=("city",))
        query_cities, corpus_cities = np.indices(SCORES.shape) % 3
        scores = np.where(query_cities == corpus_cities, SCORES, -np.inf)
    curve_rows = recall_curve(questions, index, 10, conditions).collect()
    curve = {row.candidates: row for row in curve_rows}
    assert curve[6000].recall == 1 and sum(row.is_default for row in curve_rows) == 1
    true_positives = count_true_positives(
        search_cells(questions, index, 10, conditions, SearchBudget(0, 1280, 0)), scores
    )
    assert (
        curve[1280].recall == pytest.approx(true_positives.mean() / 10)
        and curve[1280].recall < 1
    )
    assert curve[1280].complete_share == pytest.approx((true_positives == 10).mean())


def test_tuned_budget_meets_recall_target_on_held_out_queries_where_default_fails(
    questions, index
):
    tuned, untuned = (
        search_cells(questions, index, 10, effort=budget)
        for budget in (None, SearchBudget())
    )
    assert (
        count_true_positives(untuned, SCORES)[100:].mean()
        < 9
        <= count_true_positives(tuned, SCORES)[100:].mean()
    )
    assert index.effort.share < 1


def test_tuning_keeps_budget_for_zero_vectors_or_no_queries(spark, questions, index):
    for degenerate_queries in (
        make_vectors_df(spark, "query_id", 0 * ASKED[:3]),
        questions.limit(0),
    ):
        assert tune_search_params(degenerate_queries, index) == index.effort
    with pytest.raises(ValueError, match="between 0 and 1"):
        tune_search_params(questions, index, recall=90)


def test_approximate_neighbors_probes_more_cells_to_reach_recall_target(spark):
    points = STORED[:1500].astype(float)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    vectors = make_vectors_df(spark, "id", STORED[:1500])
    assert (
        count_true_positives(approximate_neighbors(vectors, recall=0), scores).mean()
        < 8
    )
    assert count_true_positives(approximate_neighbors(vectors), scores).mean() >= 8.8
