"""A combined, incrementally updated index matches a search over the current documents."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    CallLog,
    connect_duckdb,
    make_df,
    recording_encoder,
    rows_read,
    collect_sorted,
)
from tests.test_approximate import validate_and_measure_recall
from townvoice.cli import main
from townvoice.functions.matrices import round_half_up, normalize_rows
from townvoice.jobs import review_index
from townvoice.jobs.review_index import ReviewIndex, target_cell_size
from townvoice.models.encoders import word_encoder
from townvoice.operators import cell_upkeep
from townvoice.operators.cell_index import SearchBudget
from townvoice.operators.documents import review_documents
from townvoice.plans import approximate
from townvoice.plans.changes_sql import GOLD_LAYER_UPDATE
from townvoice.plans.inputs import LOAD_TIME
from townvoice.sources.tables import Table


def exact_scores(queries: dict[int, str], texts: dict[str, str]) -> dict:
    embeddings = (
        word_encoder().load()([*texts_by_id.values()])
        for texts_by_id in (queries, texts)
    )
    query_vectors, document_vectors = (
        normalize_rows(matrix).astype(np.float32).astype(float) for matrix in embeddings
    )
    scores = round_half_up(query_vectors @ document_vectors.T, 6)
    return {query_id: dict(zip(texts, row)) for query_id, row in zip(queries, scores)}


def test_recall_is_at_least_90_percent_after_both_change_feeds(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    current_documents = connection.sql(GOLD_LAYER_UPDATE).select(
        "document_id, business_name, document_text"
    )
    documents = {row[0]: row[1:] for row in current_documents.fetchall()}
    queries = dict(
        connection.sql("SELECT query_id, question FROM search_requests").fetchall()
    )
    ground_truth = exact_scores(
        queries, {key: text for key, (_, text) in documents.items()}
    )

    rows = collect_sorted(approximate.review_index_upkeep(spark, sample_dir))
    assert all(row[4:] == (*documents[row[2]], len(documents)) for row in rows)
    assert (
        validate_and_measure_recall(
            [row[:4] for row in rows], ground_truth, dict.fromkeys(ground_truth, 10)
        )
        >= 0.9
    )


def review(number: int, **overrides) -> dict:
    """Build a synthetic review on one of twenty topics."""
    text = f"{f'theme{number % 20} ' * 6} word{number}"
    return {
        "review_id": f"r{number}",
        "business_id": f"b{number % 50}",
        "text": text,
        **overrides,
    }


def make_change_feed(spark, name: str, rows: list[dict]):
    change_defaults = {"changed_at": datetime(2024, 1, 1), "op": "upsert"}
    return make_df(
        spark,
        name,
        [{**change_defaults, "change_id": n, **row} for n, row in enumerate(rows)],
    )


def test_index_lifecycle(spark, tmp_path, monkeypatch):
    layout = replace(review_index.ENTRY_LAYOUT, group_rows=16)
    monkeypatch.setattr(review_index, "ENTRY_LAYOUT", layout)
    monkeypatch.setattr(cell_upkeep, "BLOCK_ROWS", 100)
    call_log = CallLog(tmp_path / "journal")
    encoder = recording_encoder(call_log)
    *shards, index = (
        ReviewIndex(spark, f"{tmp_path}/{name}", encoder) for name in "abc"
    )
    listings = make_df(
        spark, "businesses", [{"business_id": f"b{n}"} for n in range(50)]
    )
    for start, shard in zip((0, 200), shards):
        reviews = make_df(
            spark, "reviews", [review(start + n) for n in [0, *range(200)]]
        )
        shard.build(review_documents(reviews, listings, LOAD_TIME))
    assert len(call_log.take()) == 400

    with pytest.raises(ValueError, match="more than one"):
        index.combine([shards[0], shards[0]], listings)
    with pytest.raises(ValueError, match="built with"):
        replace(index, encoder=word_encoder(8)).combine(shards, listings)
    index.combine(shards, listings, LOAD_TIME)
    assert index.size() == 400 and call_log.take() == []
    assert index.cells.read()[["cell"]].distinct().count() == index.cells.read().count()
    assignments_before = dict(
        collect_sorted(index.entries.read(), "document_id", "cell")
    )

    same_text_reviews = [review(0, review_id=f"copy{n}") for n in range(250)]
    other_changes = [
        review(1, text="quince"),
        review(2, user_id="other"),
        review(3, op="delete"),
    ]
    business_changes = [{"business_id": "b4", "name": "Grove"}]
    feeds = make_change_feed(
        spark, "business_changes", business_changes
    ), make_change_feed(spark, "review_changes", same_text_reviews + other_changes)
    original_merge = Table.merge

    def interrupt_before_cells_merge(table, *args):
        if table.path == index.cells.path:
            raise KeyboardInterrupt
        original_merge(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "merge", interrupt_before_cells_merge)
        index.apply_changes(*feeds, LOAD_TIME)
    assert index.size() == 649 and len(call_log.take()) == 250 + 1 + 8
    index.refresh()

    assignments_after = dict(
        collect_sorted(index.entries.read(), "document_id", "cell")
    )
    assert (
        sum(
            assignments_after.get(key) != cell
            for key, cell in assignments_before.items()
        )
        <= 40
    )
    cell_sizes = collect_sorted(index.entries.read().groupBy("cell").count())
    assert cell_sizes == collect_sorted(index.cells.read(), "cell", "size")
    assert index.cells.read().agg(F.max("size")).first()[0] <= 2 * target_cell_size(649)

    files_before = set(Path(index.folder).glob("[!_]*s/**/*"))
    index.apply_changes(*feeds, LOAD_TIME)
    assert (
        set(Path(index.folder).glob("[!_]*s/**/*")) == files_before
        and call_log.take() == []
    )

    with rows_read(spark) as read_counts:
        (hit,) = index.search("quince", n=1, effort=SearchBudget(per_root=4)).collect()
    assert hit.review_id == "r1" and read_counts["entries"] < 649 / 2
    queries = {1: "grove theme4", 2: "word3 theme3", 3: ""}
    texts = dict(collect_sorted(index.documents.read(), "document_id", "document_text"))
    queries_df = make_df(spark, "query_id long, question string", [*queries.items()])
    hits = collect_sorted(
        index.search(queries_df, effort=SearchBudget(1.0)),
        "query_id",
        "rank",
        "document_id",
    )
    assert hits == [
        (query_id, rank, key)
        for query_id, scores in exact_scores(queries, texts).items()
        for rank, key in enumerate(
            sorted(scores, key=lambda key: (-scores[key], key))[:10], 1
        )
    ]


def test_tuned_budget_persists_until_entries_are_replaced(spark, tmp_path, monkeypatch):
    low_budget = SearchBudget(per_root=1)
    monkeypatch.setattr(review_index, "QUESTION_EFFORT", low_budget)
    # Synthetic texts of random words have almost no cluster structure.
    word_ids = np.random.default_rng(0).integers(0, 60, (320, 30))
    texts = [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]
    reviews = make_df(spark, "reviews", [review(n, text=texts[n]) for n in range(300)])
    index = ReviewIndex(spark, f"{tmp_path}/index", word_encoder())
    index.build(review_documents(reviews, make_df(spark, "businesses", []), LOAD_TIME))
    assert index.effort() == low_budget

    queries = dict(enumerate(texts[300:]))
    queries_df = make_df(spark, "query_id long, question string", [*queries.items()])
    queries_df.write.parquet(f"{tmp_path}/questions")
    main(
        [
            "--output",
            f"{tmp_path}/curve",
            "tune-index",
            index.folder,
            f"{tmp_path}/questions",
        ]
    )
    curve = collect_sorted(
        spark.read.parquet(f"{tmp_path}/curve"), "candidates", "recall", "is_default"
    )
    assert curve[0][1] < 0.9 and [
        recall >= 0.95 for _, recall, is_default in curve if is_default
    ] == [True]

    ground_truth = exact_scores(
        queries,
        dict(collect_sorted(index.documents.read(), "document_id", "document_text")),
    )
    hits = collect_sorted(
        index.search(queries_df), "query_id", "rank", "document_id", "score"
    )
    assert (
        validate_and_measure_recall(hits, ground_truth, dict.fromkeys(ground_truth, 10))
        >= 0.95
    )

    tuned_budget = index.effort()
    index.entries.append(index.entries.read().limit(0))
    assert index.effort() == tuned_budget != low_budget
    index.entries.replace(index.entries.read())
    assert index.effort() == low_budget


def test_vectors_are_assigned_to_new_cells_when_none_exist(spark, no_shortcuts):
    vectors = make_df(
        spark, "id string, embedding array<float>", [("a", [1.0]), ("b", [9.0])]
    )
    entry_rows = [(1, [0.0]), (1 << 24, [10.0])] * 40
    entries = make_df(spark, "cell long, embedding array<float>", entry_rows)
    cells = cell_upkeep.summarize_cells(entries).checkpoint()
    assert collect_sorted(cells, "cell", "size", "block") == [
        (1, 40, 0),
        (1 << 24, 40, 1),
    ]
    blocks = cell_upkeep.summarize_blocks(cells).checkpoint()
    assignments = cell_upkeep.assign_to_nearest_cells(
        vectors, blocks, cells.filter("block = 0")
    )
    assert collect_sorted(assignments, "id", "cell") == [("a", 1), ("b", 1 << 24)]
    assignments = cell_upkeep.assign_to_nearest_cells(
        vectors, blocks.limit(0), cells.limit(0)
    )
    assert collect_sorted(assignments, "id", "cell") == [("a", 0), ("b", 0)]
