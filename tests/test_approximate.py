"""Test that approximate results stay within their error bounds of the exact results."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.support import connect_duckdb, column_to_matrix, collect_sorted
from townvoice.jobs.indexes import read_cell_index, write_cell_index
from townvoice.operators import cell_index
from townvoice.operators.cell_index import SearchBudget, plan_cell_probes, search_cells
from townvoice.operators.compression import compress_vectors
from townvoice.operators.kpis import customer_reach
from townvoice.operators.similarity import FilterConditions, knn_join
from townvoice.plans import approximate, dashboard, documents, search_sql
from townvoice.plans.documents_sql import ALL_DOCUMENTS
from townvoice.plans.inputs import PlanInputs
from townvoice.sources.workspace import materialize


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def validate_and_measure_recall(
    rows: list[tuple], ground_truth: dict, top_k_by_query: dict, tolerance: float = 0.0
) -> float:
    """Validate the count, order and scores of each query's results, and return overall recall.

    `rows` are (query id, rank, candidate id, score); `ground_truth` has all exact scores per query.
    """
    results = defaultdict(list)
    for query_id, rank, hit_id, score in rows:
        results[query_id].append((-score, hit_id))
        assert rank == len(results[query_id])
        assert abs(score - ground_truth[query_id][hit_id]) <= tolerance
    true_positives = 0
    for query_id, scores in ground_truth.items():
        top_scores = sorted(scores.values(), reverse=True)[
            : max(top_k_by_query[query_id], 0)
        ]
        assert results[query_id] == sorted(results[query_id])
        assert (
            len({hit_id for _, hit_id in results[query_id]})
            == len(results[query_id])
            == len(top_scores)
        )
        true_positives += sum(
            scores[hit_id] >= top_scores[-1] for _, hit_id in results[query_id]
        )
    return true_positives / len(rows)


def exact_scores(data_dir: str, columns: str, ranking_sql: str) -> dict:
    ground_truth = defaultdict(dict)
    scored = connect_duckdb(data_dir).sql(f"SELECT {columns} FROM ({ranking_sql})")
    for query_id, candidate_id, score in scored.fetchall():
        ground_truth[query_id][candidate_id] = score
    return ground_truth


@pytest.mark.parametrize(
    ("plan", "error"),
    [
        (approximate.approximate_review_search, 0.0),
        (approximate.compressed_vector_search, 0.01),
    ],
)
def test_review_search_recall_is_at_least_90_percent(spark, data_dir, plan, error):
    ground_truth = exact_scores(
        data_dir, "query_id, review_id, score", search_sql.RANKED_REVIEWS
    )
    rows = collect_sorted(plan(spark, data_dir))
    assert (
        validate_and_measure_recall(
            rows, ground_truth, dict.fromkeys(ground_truth, 10), error
        )
        >= 0.9
    )


def test_filtered_search_returns_top_k_results_and_respects_filters(spark, data_dir):
    ranking_sql = search_sql.RANKED_FILTERED_DOCUMENTS
    ground_truth = exact_scores(data_dir, "query_id, document_id, score", ranking_sql)
    top_ks = connect_duckdb(data_dir).sql(
        "SELECT query_id, ifnull(top_k, 5) FROM search_requests"
    )
    rows = collect_sorted(approximate.approximate_filtered_search(spark, data_dir))
    assert (
        validate_and_measure_recall(rows, ground_truth, dict(top_ks.fetchall())) >= 0.9
    )


def test_business_neighbors_recall_is_at_least_80_percent(spark, odd_dir, data_root):
    for data_dir in (odd_dir, str(data_root / "sf0.1")):
        table = PlanInputs(spark, data_dir)["business_vectors"].toArrow()
        table = table.filter(column_to_matrix(table).any(axis=1))
        ids, scores = (
            table["business_id"].to_pylist(),
            column_to_matrix(table) @ column_to_matrix(table).T,
        )
        ground_truth = {
            query_id: {
                other_id: score
                for other_id, score in zip(ids, row, strict=True)
                if other_id != query_id
            }
            for query_id, row in zip(ids, scores, strict=True)
        }
        rows = collect_sorted(
            approximate.approximate_business_neighbors(spark, data_dir)
        )
        assert (
            validate_and_measure_recall(
                rows, ground_truth, dict.fromkeys(ground_truth, 10)
            )
            >= 0.8
        )


def test_index_search_is_exact_at_full_budget_and_returns_k_results_at_zero_budget(
    spark, odd_dir, no_shortcuts, tmp_path
):
    inputs = PlanInputs(spark, odd_dir)
    queries = inputs.question_vectors()
    vectors = inputs.review_vectors()
    write_cell_index(vectors, str(tmp_path))
    index = read_cell_index(spark, str(tmp_path))
    exact = collect_sorted(knn_join(queries, vectors, 30))
    assert (
        collect_sorted(search_cells(queries, index, 30, effort=SearchBudget(share=1.0)))
        == exact
    )
    assert search_cells(queries, index, 30, effort=SearchBudget(0.0, 0)).count() == len(
        exact
    )


def test_cell_size_is_bounded_with_few_regions_and_many_duplicate_vectors(
    spark, sample_dir, tmp_path, monkeypatch
):
    for name, value in {
        "MAX_CELLS": 2,
        "BLOCK_ROWS": 700,
        "MAX_MEAN_CELL_ROWS": 10,
    }.items():
        monkeypatch.setattr(cell_index, name, value)
    inputs = PlanInputs(spark, sample_dir)
    queries = inputs.question_vectors()
    vectors = inputs.review_vectors()
    duplicates = vectors.limit(1).selectExpr(
        "explode(sequence(1, 1200)) AS n", "embedding"
    )
    vectors = materialize(
        vectors.union(duplicates.selectExpr("string(n)", "embedding"))
    )
    write_cell_index(vectors, str(tmp_path))
    index = read_cell_index(spark, str(tmp_path))
    assert tuple(index.cells.agg(F.max("size"), F.sum("size")).first()) == (
        20,
        vectors.count(),
    )

    exact = knn_join(queries, vectors, 10)
    cutoff_scores = dict(collect_sorted(exact.filter("rank = 10"), "query_id", "score"))
    hits = collect_sorted(search_cells(queries, index, 10), "query_id", "score")
    assert (
        np.mean([score >= cutoff_scores[query_id] for query_id, score in hits]) >= 0.9
    )


def test_rows_scored_grow_less_than_3x_for_10x_vectors(spark, data_root, tmp_path):
    rows_per_query = []
    for scale in ("sf0.01", "sf0.1"):
        inputs = PlanInputs(spark, str(data_root / scale))
        write_cell_index(inputs.review_vectors(), f"{tmp_path}/{scale}")
        index = replace(read_cell_index(spark, f"{tmp_path}/{scale}"), entries=None)
        queries = inputs.question_vectors().withColumn("depth", lit(10))
        probes = plan_cell_probes(
            queries, index, FilterConditions(), SearchBudget()
        ).join(index.cells, "cell")
        (probed_rows,) = probes.agg(F.sum("size")).first()
        rows_per_query.append(probed_rows / queries.count() + index.cells.count())
    assert rows_per_query[1] < 3 * rows_per_query[0]


def test_compressed_vector_uses_one_byte_per_dimension(spark, odd_dir):
    compressed = compress_vectors(PlanInputs(spark, odd_dir).review_vectors())
    assert compressed.dtypes == [
        ("review_id", "string"),
        ("codes", "binary"),
        ("step", "float"),
    ]
    assert collect_sorted(compressed.select(length("codes")).distinct()) == [(384,)]


def test_small_customer_counts_are_exact(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT name, count(*), count(DISTINCT user_id) FROM reviews
        JOIN businesses USING (business_id) WHERE name IS NOT NULL GROUP BY name"""
    )
    assert collect_sorted(dashboard.chain_customer_reach(spark, data_dir)) == sorted(
        exact.fetchall()
    )


def test_large_customer_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ids = spark.range(120_000)
    reviews = ids.selectExpr("string(id % 3) business_id", "string(id div 2) user_id")
    businesses = spark.range(3).selectExpr("string(id) business_id", "'Chain' name")
    estimate = customer_reach(reviews, businesses).first().reviewers
    assert estimate == pytest.approx(60_000, rel=0.05)
    duplicated = reviews.union(reviews).repartition(5)
    assert customer_reach(duplicated, businesses).first().reviewers == estimate


def test_length_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"""SELECT document_type, ifnull(nullif(primary_category, ''), '(unknown)'),
            list_sort(list(length(document_text))) FROM ({ALL_DOCUMENTS}) GROUP BY ALL"""
    )
    reports = collect_sorted(documents.document_length_quantiles(spark, data_dir))
    for report, (*group_key, lengths) in zip(
        reports, sorted(groups.fetchall()), strict=True
    ):
        count = len(lengths)
        assert report[:5] == (
            *group_key,
            count,
            sum(n > 1000 for n in lengths),
            lengths[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), report[5:], strict=True):
            ranks = np.flatnonzero(np.array(lengths) == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.005 * count + 1
