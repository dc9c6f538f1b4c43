"""Tests comparing nearest-neighbour joins and the plans built on them with brute-force results."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    connect_duckdb,
    diff_results,
    make_df,
    column_to_matrix,
    collect_sorted,
)
from townvoice.functions.shortlists import EXCLUDED, ScoreBlock, TopKAccumulator
from townvoice.operators import scans
from townvoice.operators.similarity import knn_join
from townvoice.plans import insights, insights_sql, search, search_sql
from townvoice.plans.inputs import PlanInputs

SCORES = st.lists(
    st.sampled_from([EXCLUDED, -1.0, 0.0, 0.0, 0.0, 2.0]), min_size=3, max_size=3
)
ROWS = st.tuples(st.text("ab😀！", max_size=2), st.integers(0, 2), SCORES)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(ROWS, min_size=1, max_size=30), min_size=1, max_size=5),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_top_k_accumulator_keeps_best_row_per_top_id(batches, k_values):
    with patch("townvoice.functions.shortlists.MIN_ENTRIES_TO_SORT", 0):
        accumulator = TopKAccumulator(np.array(k_values), ["id", "part"])
    for batch in batches:
        ids, parts, scores = zip(*batch, strict=True)
        block = ScoreBlock(np.arange(3), np.arange(len(batch)), np.array(scores).T)
        accumulator.offer(pa.table({"id": ids, "part": parts}), [block])

    expected = []
    for query_idx, k in enumerate(k_values):
        rows = sorted(
            (-s[query_idx], key, part) for batch in batches for key, part, s in batch
        )
        best_by_id = {}
        for neg_score, key, part in rows:
            if -neg_score != EXCLUDED:
                best_by_id.setdefault(key, (key, part, -neg_score, query_idx))
        expected += list(best_by_id.values())[:k]
    assert [tuple(row.values()) for row in accumulator.result().to_pylist()] == expected


def test_identical_vectors_tie_regardless_of_batching(spark, no_shortcuts):
    rng = np.random.default_rng(0)
    query_vectors, corpus_vectors = (
        rng.normal(size=(n, 384)).astype(np.float32) / 20 for n in (300, 7)
    )
    queries = make_df(
        spark, "query_id long, embedding array<float>", list(enumerate(query_vectors))
    )
    duplicates = [(n, corpus_vectors[n % 7]) for n in range(500)]
    corpus = make_df(spark, "id long, embedding array<float>", duplicates)
    nearest = (query_vectors.astype(float) @ corpus_vectors.T).argmax(axis=1)
    expected = [
        (q, rank + 1, nearest[q] + 7 * rank) for q in range(300) for rank in range(20)
    ]
    assert (
        collect_sorted(knn_join(queries, corpus, 20), "query_id", "rank", "id")
        == expected
    )


def test_queries_with_large_results_run_in_multiple_passes(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scans, "MAX_HELD_RESULTS", 1600)
    nearest = search.nearest_reviews(spark, odd_dir)
    assert (
        nearest._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        == 3
    )
    expected = connect_duckdb(odd_dir).sql(search_sql.NEAREST_REVIEWS).to_arrow_table()
    assert diff_results(nearest.toArrow(), expected) == ""


def test_knn_join_rejects_dimension_mismatch(spark):
    queries = make_df(spark, "query_id long, embedding array<float>", [(1, [1.0, 0.0])])
    corpus = make_df(spark, "id long, embedding array<float>", [(1, [1.0, 0.0, 0.0])])
    with pytest.raises(Exception, match="differ in dimension: 2 and 3"):
        knn_join(queries, corpus, 1).collect()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (search.nearest_reviews, search_sql.NEAREST_REVIEWS),
        (insights.business_pain_points, insights_sql.BUSINESS_PAIN_POINTS),
        (insights.similar_businesses, insights_sql.SIMILAR_BUSINESSES),
        (insights.nearby_competitors, insights_sql.NEARBY_COMPETITORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_splitting_groups_into_many_blocks_preserves_results(
    spark, odd_dir, no_shortcuts, monkeypatch, plan, sql
):
    monkeypatch.setattr(scans, "MIN_BLOCK_ROWS", 2)
    expected = connect_duckdb(odd_dir).sql(sql).to_arrow_table()
    assert diff_results(plan(spark, odd_dir).toArrow(), expected) == ""


def test_split_groups_over_broadcast_limit_fall_back_to_salted_join(
    spark, odd_dir, no_shortcuts, monkeypatch
):
    monkeypatch.setattr(scans, "MIN_BLOCK_ROWS", 2)
    monkeypatch.setattr(scans, "MAX_BROADCAST_ROWS", 0)
    with patch.object(scans, "lookup_join", wraps=scans.lookup_join) as salted_join:
        actual = insights.similar_businesses(spark, odd_dir).toArrow()
    expected = (
        connect_duckdb(odd_dir).sql(insights_sql.SIMILAR_BUSINESSES).to_arrow_table()
    )
    assert salted_join.called and diff_results(actual, expected) == ""


def sorted_vectors(spark, data_dir: str) -> tuple[list[str], np.ndarray]:
    table = PlanInputs(spark, data_dir).review_vectors().toArrow().sort_by("review_id")
    return table["review_id"].to_pylist(), column_to_matrix(table)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_diverse_evidence_greedily_selects_highest_marginal_gain(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    ids, vectors = sorted_vectors(spark, data_dir)
    expected = []
    for query_id, embedding in collect_sorted(
        PlanInputs(spark, data_dir).question_vectors()
    ):
        scores = vectors @ embedding
        candidates, selected = sorted(np.argsort(-scores, kind="stable")[:50]), []
        for rank in range(1, 6):
            gains = [
                scores[n] - max(vectors[selected] @ vectors[n], default=0) / 2
                for n in candidates
            ]
            selected.append(candidates.pop(np.argmax(gains)))
            expected.append(
                (query_id, rank, ids[selected[-1]], scores[selected[-1]], max(gains))
            )
    assert collect_sorted(search.diverse_evidence(spark, data_dir)) == expected
