"""Pruning with quantized vectors preserves results, and store reads skip unneeded data."""

import shutil
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import countDistinct

from tests.support import (
    CallLog,
    list_data_files,
    make_df,
    recording_encoder,
    rows_read,
    collect_sorted,
)
from townvoice.cli import main
from townvoice.functions import contenders
from townvoice.functions.byte_codes import ByteCodes
from townvoice.functions.matrices import inner_products, normalize_rows
from townvoice.jobs import vectors as vector_jobs
from townvoice.jobs.business_index import read_business_index
from townvoice.jobs.changes import apply_changes
from townvoice.jobs.search import text_search
from townvoice.jobs.vectors import (
    build_vector_stores,
    open_stores,
    refresh_vector_store,
)
from townvoice.models.encoders import word_encoder
from townvoice.operators import filtered_search, pruning, search
from townvoice.operators.changes import with_change_version
from townvoice.operators.documents import business_documents, review_documents
from townvoice.operators.embedding import build_vector_table, with_stored_forms
from townvoice.operators.filtered_search import prefiltered_hits
from townvoice.operators.pruning import prune_vectors, pruned_knn_join
from townvoice.operators.similarity import FilterConditions
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.schemas import REVIEWS
from townvoice.sources import stores
from townvoice.sources.stores import (
    get_business_index,
    get_gold_table,
    get_vector_store,
)
from townvoice.sources.workspace import materialize
from townvoice.streaming.arrivals import Schedule, read_parquet_stream
from townvoice.streaming.documents import stream_review_vectors

REVIEW_COUNT = 16_000
WORD_ENCODER = word_encoder()
FLOATS = st.floats(width=32, allow_nan=False, allow_infinity=False)


@settings(deadline=None, max_examples=300, database=None)
@given(arrays(np.float32, st.tuples(st.just(6), st.integers(1, 400)), elements=FLOATS))
def test_quantization_error_bound_holds_for_finite_floats(vectors):
    vectors = vectors.astype(np.float64)
    quantized = ByteCodes.unpack(ByteCodes.of(vectors).packed()[1:])
    # The worst-case query is parallel to the quantization residual.
    residuals = vectors[1:] - quantized.codes * quantized.steps[:, None]
    directions = normalize_rows(
        np.vstack([vectors, residuals, np.eye(1, vectors.shape[1])])
    )
    slack = quantized.upper_bounds(directions) - vectors[1:] @ directions.T
    assert ((0 <= slack) & (slack <= 2 * quantized.errors[:, None])).all()
    pair_bounds = quantized.pair_errors(
        np.arange(5)[:, None], abs(directions).sum(axis=1)
    )
    assert (abs(slack - quantized.errors[:, None]) <= pair_bounds).all()


def brute_force_top_k(
    query_vectors: np.ndarray, corpus_rows: list[tuple], k_values: list[int], decimals
) -> list[tuple]:
    vectors_by_id = dict(corpus_rows)
    scores = inner_products(
        query_vectors.astype(float),
        np.array([*vectors_by_id.values()], float),
        decimals,
    )
    return [
        (query_id, rank, hit_id, -negated_score)
        for query_id, k in enumerate(k_values)
        for rank, (negated_score, hit_id) in enumerate(
            sorted(zip(-scores[query_id], vectors_by_id))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    ("decimals", "in_tiles", "open_pairs"),
    [(None, False, 10**6), (2, True, 10**6), (6, False, 50)],
)
def test_pruned_knn_matches_brute_force_with_ties_duplicates_and_candidate_overflow(
    spark, request, configure, monkeypatch, decimals, in_tiles, open_pairs
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    if in_tiles:
        request.getfixturevalue("no_shortcuts")
    monkeypatch.setattr(pruning, "MAX_OPEN_PAIRS", open_pairs)
    monkeypatch.setattr(contenders, "MIN_PAIRS_TO_SIFT", 10)
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32)) * rng.choice(
        [0, 0.1, 1, 1, 5], size=(1500, 1)
    )
    near_duplicates = base_vectors[1] + rng.normal(size=(300, 32)) * 1e-5
    matrix = np.vstack(
        [base_vectors, near_duplicates, [9 * base_vectors[2]] * 900]
    ).astype(np.float32)
    corpus_rows = list(zip(map(str, rng.permutation(len(matrix))), matrix))
    query_vectors = np.vstack(
        [matrix[:6], np.zeros((1, 32)), rng.normal(size=(13, 32)) * 1e-3]
    )
    query_vectors = query_vectors.astype(np.float32)
    k_values = [1, 7, 40, 0, 5000] * 4
    schema = "query_id long, embedding array<float>, depth int"
    queries = make_df(spark, schema, list(zip(range(20), query_vectors, k_values)))
    vectors = make_df(
        spark, "id string, embedding array<float>", corpus_rows + corpus_rows[::3] * 2
    )

    hits = pruned_knn_join(
        queries, materialize(with_stored_forms(vectors)), 5000, decimals
    )
    assert collect_sorted(hits) == brute_force_top_k(
        query_vectors, corpus_rows, k_values, decimals
    )


@pytest.mark.parametrize("in_tiles", [False, True])
def test_filtered_out_rows_do_not_affect_pruning(spark, request, monkeypatch, in_tiles):
    if in_tiles:
        request.getfixturevalue("no_shortcuts")
    monkeypatch.setattr(contenders, "MIN_PAIRS_TO_SIFT", 10)
    rng = np.random.default_rng(1)
    towns = rng.choice(["large", "small", None], 1500, p=[0.9, 0.03, 0.07])
    ratings = rng.choice([1.0, 3.0, 5.0, None], 1500)
    # Scale down the small town's vectors so that the large town's vectors outscore them all.
    matrix = (
        rng.integers(-2, 3, (1500, 8)) * np.where(towns == "small", 0.01, 1)[:, None]
    )
    corpus_rows = list(
        zip(map(str, rng.permutation(1500)), np.float32(matrix), towns, ratings)
    )
    filters = [
        (town, min_rating)
        for town in (None, "large", "small", "nowhere")
        for min_rating in (None, 3.0)
    ]
    query_vectors = np.float32([*rng.integers(-2, 3, (2, 8)), np.zeros(8)])
    query_rows = [(n, query_vectors[n // 8], *filters[n % 8]) for n in range(24)]

    def filter_corpus(town: str | None, min_rating: float | None) -> list[tuple]:
        rating_matches = (
            row
            for row in corpus_rows
            if min_rating is None or (row[3] or 0) >= min_rating
        )
        return [row[:2] for row in rating_matches if town in (None, row[2])]

    columns = "embedding array<float>, town string, rating double"
    queries = make_df(spark, f"query_id long, {columns}", query_rows)
    quantized = with_stored_forms(
        make_df(spark, f"key string, {columns}", corpus_rows + corpus_rows[::3])
    )
    conditions = FilterConditions(equal=("town",), at_least=("rating",))
    assert collect_sorted(
        pruned_knn_join(queries, materialize(quantized), 30, None, conditions)
    ) == [
        (query_id, *hit[1:])
        for query_id, vector, *filter_values in query_rows
        if filter_corpus(*filter_values)
        for hit in brute_force_top_k(
            vector[None], filter_corpus(*filter_values), [30], None
        )
    ]


def test_second_scan_finds_hits_concentrated_in_one_partition(spark):
    ascending_vectors = spark.range(0, 4000, 1, 8).selectExpr(
        "id", "array(float(id), 1F) AS embedding"
    )
    query = make_df(spark, "query_id long, embedding array<float>", [(0, [1.0, 0.0])])
    hits = pruned_knn_join(
        query, materialize(with_stored_forms(ascending_vectors)), 450
    )
    assert collect_sorted(hits, "rank", "id") == [
        (rank, 4000 - rank) for rank in range(1, 451)
    ]


def test_pruning_leaves_few_candidates(spark, data_root):
    inputs = PlanInputs(spark, str(data_root / "sf0.1"))
    query = inputs.question_vectors().filter("array_max(embedding) > 0").limit(1)
    _, candidates = prune_vectors(query, with_stored_forms(inputs.review_vectors()), 50)
    assert 50 <= candidates.count() <= 250


def test_rejects_query_with_mismatched_dimension(spark):
    queries = make_df(spark, "query_id long, embedding array<float>", [(1, [1.0, 0.0])])
    vectors = make_df(spark, "id long, embedding array<float>", [(1, [1.0, 0.0, 0.0])])
    with pytest.raises(Exception, match="differ in dimension: 2 and 3"):
        pruned_knn_join(queries, with_stored_forms(vectors), 1)


def generate_reviews(spark, start: int, end: int):
    text_expr = "array_join(transform(sequence(1, 12), n -> concat('w', pmod(hash(id, n), 900))), ' ')"
    return spark.range(start, end).selectExpr(
        "md5(string(id)) AS review_id",
        "concat('b', id % 800) AS business_id",
        "'u' AS user_id",
        "DATE '2020-01-01' AS date",
        "double(pmod(hash(id), 5) + 1) AS stars",
        f"{text_expr} AS text",
    )


def shrink_row_groups(patch) -> None:
    for name, group_rows in {
        "DOCUMENT_LAYOUT": 32,
        "BUSINESS_INDEX_LAYOUT": 100,
    }.items():
        patch.setattr(
            stores, name, replace(getattr(stores, name), group_rows=group_rows)
        )


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("built"))
    listings = make_df(
        spark, "businesses", [{"business_id": f"b{n}"} for n in range(800)]
    )
    reviews = review_documents(
        generate_reviews(spark, 0, REVIEW_COUNT), listings, LOAD_TIME
    )
    with pytest.MonkeyPatch.context() as patch:
        shrink_row_groups(patch)
        for corpus, documents in {
            "business": business_documents(listings),
            "review": reviews,
        }.items():
            gold = get_gold_table(spark, path, corpus)
            gold.replace(
                gold.arrange(with_change_version(documents), documents.count())
            )
        build_vector_stores(spark, path, path, WORD_ENCODER)
    return path


@pytest.fixture
def folder(built, tmp_path, monkeypatch) -> str:
    """Copy the gold tables and stores (many small row groups) and force the large-table search path."""
    shrink_row_groups(monkeypatch)
    for module in (search, filtered_search):
        monkeypatch.setattr(module, "is_quick_to_read", lambda _: False)
    return str(shutil.copytree(built, tmp_path / "copy"))


def test_search_scans_all_byte_codes_but_few_rows_of_other_columns(
    spark, folder, monkeypatch
):
    with rows_read(spark) as read_counts:
        hits = collect_sorted(
            text_search(spark, "w1 w2 w3", folder, WORD_ENCODER, doc_type="review")
        )
    assert read_counts["review_vectors.byte_codes"] == REVIEW_COUNT
    for column in ("embedding", "city"):
        assert 50 <= read_counts[f"review_vectors.{column}"] < REVIEW_COUNT / 10
    assert 5 <= read_counts["review_vectors.document_text"] <= 5 * 32

    monkeypatch.setattr(search, "is_quick_to_read", lambda _: True)
    assert hits == collect_sorted(
        text_search(spark, "w1 w2 w3", folder, WORD_ENCODER, doc_type="review")
    )


def test_business_filtered_requests_keep_hits_when_others_need_backfill(
    spark, folder, monkeypatch
):
    (target_review,) = generate_reviews(spark, 7, 8).collect()
    request_rows = [
        {
            "query_id": n,
            "question": target_review.text,
            "business_id": f"b{n}",
            "top_k": 2,
        }
        for n in range(9)
    ]
    requests = make_df(spark, "search_requests", request_rows)
    corpora = open_stores(spark, folder, WORD_ENCODER)
    options = {
        "doc_type": "review",
        "overfetch": search.OverfetchFactors(reviews_of_one_business=20),
    }
    hits = search.semantic_search(requests, corpora, **options).collect()
    assert 1 <= sum(not hit.backfilled for hit in hits) < 9 and len(hits) == 18
    monkeypatch.setattr(search, "is_quick_to_read", lambda _: True)
    assert sorted(hits) == collect_sorted(
        search.semantic_search(requests, corpora, **options)
    )


def run_prefiltered_search(spark, store_dir: str, queries, **options) -> list[tuple]:
    hits = text_search(
        spark, queries, store_dir, WORD_ENCODER, retrieve=prefiltered_hits, **options
    )
    return collect_sorted(hits)


def test_prefiltered_search_fetches_only_unpruned_vectors(spark, folder, monkeypatch):
    filters = [
        {"sentiment": "Neutral"},
        {"business_id": "b7"},
        {"city": "nowhere"},
        {"top_k": 0},
    ]
    request_rows = [
        {
            "query_id": n,
            "question": "w1 w2 w3",
            "min_stars": 2.0 + n % 2,
            **filter_values,
        }
        for n, filter_values in enumerate(filters)
    ]
    requests = make_df(spark, "search_requests", request_rows)
    with rows_read(spark) as read_counts:
        hits = run_prefiltered_search(spark, folder, requests, doc_type="review")
    # Every request has min_stars >= 2, so predicate pushdown skips Parquet pages of one-star reviews.
    assert (
        len(hits) == 10
        and REVIEW_COUNT / 2 < read_counts["review_vectors.byte_codes"] < REVIEW_COUNT
    )
    assert 10 <= read_counts["review_vectors.embedding"] < REVIEW_COUNT / 10

    monkeypatch.setattr(filtered_search, "is_quick_to_read", lambda _: True)
    assert hits == run_prefiltered_search(spark, folder, requests, doc_type="review")


def test_prefiltering_by_business_reads_only_its_reviews(
    spark, folder, monkeypatch, capsys
):
    with rows_read(spark) as read_counts:
        hits = run_prefiltered_search(
            spark, folder, "w1 w2 w3", doc_type="review", business_id="b7"
        )
    assert (
        "review_vectors.byte_codes" not in read_counts
        and 20 <= read_counts["review_vectors"] <= 20 * 32
    )
    assert len(hits) == 5

    monkeypatch.setattr(filtered_search, "is_quick_to_read", lambda _: True)
    cli_args = ["--question", "w1 w2 w3", "--business-id", "b7", "--filter-first"]
    main(["ask", folder, f"{folder}/answers", *cli_args])
    assert f"[{', '.join(hit[4] for hit in hits)}]" in capsys.readouterr().out


def test_backfill_reads_only_requested_business(spark, folder):
    request_rows = [{"query_id": 1, "business_id": "b7", "min_stars": 2.0, "top_k": 6}]
    batch = search.SearchBatch.of(
        search.prepare_requests(make_df(spark, "search_requests", request_rows))
    )
    reviews = open_stores(spark, folder).reviews
    with rows_read(spark) as read_counts:
        candidates = collect_sorted(search.get_backfill_candidates(batch, reviews))
    assert (
        "review_vectors" not in read_counts
        and 20 <= read_counts["review_vectors_by_business"] <= 100
    )
    full_scan_candidates = search.get_backfill_candidates(
        batch, replace(reviews, by_business=None)
    )
    assert len(candidates) == 6 and candidates == collect_sorted(full_scan_candidates)

    store = get_vector_store(spark, folder, "review")
    store.replace(store.read().filter("business_id <> 'b7'"))
    assert search.get_backfill_candidates(
        batch, open_stores(spark, folder).reviews
    ).isEmpty()


def assert_index_matches(store) -> None:
    index = read_business_index(store)
    assert collect_sorted(index) == collect_sorted(
        store.read().dropna(subset="business_id"), *index.columns
    )


def test_incremental_refresh_processes_only_changed_documents(
    spark, folder, tmp_path, monkeypatch
):
    gold = get_gold_table(spark, folder, "review")
    store = get_vector_store(spark, folder, "review")
    rows = [row.asDict() for row in generate_reviews(spark, -2, 8).collect()]
    edits = (
        [{}] * 2
        + [{"text": "edited"}] * 3
        + [{"business_id": "b700"}, {"business_id": None}]
    )
    edits += [{"user_id": "other"}, {"op": "delete"}, {"op": "delete"}]
    change_defaults = {"changed_at": datetime(2024, 1, 1), "op": "upsert"}
    feed = [
        {**row, **change_defaults, "change_id": n, **edits[n]}
        for n, row in enumerate(rows)
    ]
    files_before = list_data_files(gold)
    empty_business_changes = make_df(spark, "business_changes", [])
    for batch in (feed[:5], feed[5:]):
        apply_changes(
            folder,
            empty_business_changes,
            make_df(spark, "review_changes", batch),
            LOAD_TIME,
        )
    assert len(files_before) == 16 and len(files_before - list_data_files(gold)) <= 8

    input_counts = []
    original_plan_refresh = vector_jobs._plan_refresh
    call_log = CallLog(tmp_path / "journal")
    monkeypatch.setattr(
        vector_jobs,
        "_plan_refresh",
        lambda *dfs: input_counts.extend(df.count() for df in dfs)
        or original_plan_refresh(*dfs),
    )
    with rows_read(spark) as read_counts:
        assert (
            refresh_vector_store(gold, store, recording_encoder(call_log)).count() == 10
        )
    assert input_counts == [8, 8] and len(call_log.take()) == 5
    assert read_counts["review_documents"] <= 10 * 32
    recomputed = build_vector_table(gold.read(), WORD_ENCODER)
    assert collect_sorted(store.read(), *recomputed.columns) == collect_sorted(
        recomputed
    )
    assert_index_matches(store)


def test_micro_batch_reads_at_most_one_row_group_per_row_and_rewrites_no_files(
    spark, folder, tmp_path
):
    store = get_vector_store(spark, folder, "review")
    listings = make_df(spark, "businesses", [])
    generate_reviews(spark, -5, 5).write.parquet(f"{tmp_path}/inbox")
    review_stream = read_parquet_stream(spark, f"{tmp_path}/inbox", REVIEWS)
    checkpoint_dir = f"{tmp_path}/resume"
    files_before = list_data_files(store) | list_data_files(get_business_index(store))
    with rows_read(spark) as read_counts:
        query = stream_review_vectors(
            review_stream, listings, store, WORD_ENCODER, Schedule(checkpoint_dir)
        )
        query.awaitTermination()
    assert 5 <= read_counts["review_vectors"] <= 10 * 32
    assert files_before < list_data_files(store) | list_data_files(
        get_business_index(store)
    )
    assert (
        store.read().select(countDistinct("review_id")).first()[0] == REVIEW_COUNT + 5
    )
    assert_index_matches(store)
