"""Tests for the portal, stores, answers and publications after changes, using synthetic data."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_tables
from tests.support import (
    CallLog,
    make_arrow_table,
    connect_duckdb,
    diff_results,
    make_df,
    collect_sorted,
)
from townvoice.jobs.answers import Answerer
from townvoice.jobs.changes import apply_changes
from townvoice.jobs.publication import publish_delivery
from townvoice.jobs.search import text_search
from townvoice.models.generators import Generator, Prompt
from townvoice.plans import documents
from townvoice.plans.documents_sql import ALL_DOCUMENTS
from townvoice.schemas import TABLES

LISTINGS = [
    {
        "business_id": "a",
        "name": "Orchard",
        "city": "Alder",
        "state": "AA",
        "is_open": 1,
    },
    {"business_id": "b", "name": "Grove", "review_count": 9, "is_open": 1},
    {"business_id": "c", "name": "Grove End"},
]
REVIEWS = [
    {"review_id": "a1", "business_id": "a", "stars": 5.0, "text": "apple"},
    {"review_id": "a2", "business_id": "a", "stars": 1.0, "text": "berry"},
    {"review_id": "a3", "business_id": "a", "stars": 4.0, "date": date(2023, 1, 1)},
    {"review_id": "b-old", "business_id": "b", "stars": 1.0, "date": date(2015, 1, 1)},
    *[
        {"review_id": f"b{n}", "business_id": "b", "stars": 3.0, "date": day}
        for n, day in enumerate(
            date(2022, 1, 1) - timedelta(days) for days in range(120)
        )
    ],
]


def change(number: int, op: str, **values) -> dict:
    return {"change_id": number, "changed_at": datetime(2024, 1, 1), "op": op, **values}


@pytest.fixture
def raw(tmp_path) -> list[str]:
    write_tables(tmp_path, {"businesses": LISTINGS, "reviews": REVIEWS})
    return [f"{tmp_path}/businesses.parquet", f"{tmp_path}/reviews.parquet"]


@pytest.fixture
def feeds(spark):
    """Build change feeds that rename and close one business, delete another and delete a review."""
    renamed = {**LISTINGS[0], "name": "Grove", "is_open": 0}
    business_changes = [
        change(1, "upsert", **renamed),
        change(2, "delete", business_id="c"),
    ]
    review_changes = [change(1, "delete", review_id="a2")]
    return make_df(spark, "business_changes", business_changes), make_df(
        spark, "review_changes", review_changes
    )


def tagging_generator(name: str, call_log: CallLog) -> Generator:
    """Build a stub generator that logs each context and echoes it prefixed with `name`."""

    def complete(prompt: Prompt) -> str:
        context = prompt.user_message.split("\n")[-1]
        call_log.add([context])
        return f"{name}: {context}"

    return Generator(name, lambda: complete)


def test_refresh_regenerates_only_changed_contexts_regardless_of_generator(
    spark, tmp_path
):
    call_log = CallLog(tmp_path / "journal")
    path = f"{tmp_path}/answers"
    answerer_a, answerer_b = (
        Answerer(spark, path, tagging_generator(name, call_log)) for name in "AB"
    )
    schema = "query_id long, question string, context string, source_ids array<string>"
    initial_df = make_df(
        spark, schema, [(0, "q", "same", ["r1"]), (1, "q", "old", ["z", "y", "x"])]
    )
    rows = [(0, "q", "same", ["r9"]), (1, "q", "Old", ["y"]), (2, "q", "new", [])]
    updated_df = make_df(spark, schema, rows)
    with pytest.raises(FileNotFoundError):
        answerer_a.refresh(initial_df)
    answerer_a.answer(initial_df)
    call_log.take()

    report_columns = ["query_id", "dropped_ids", "regenerated", "old_answer", "answer"]
    assert collect_sorted(answerer_b.refresh(updated_df), *report_columns) == [
        (0, ["r1"], False, "A: same", "A: same"),
        (1, ["z", "x"], True, "A: old", "B: Old"),
        (2, [], True, None, "B: new"),
    ]
    assert call_log.take() == ["Old", "new"]
    assert collect_sorted(spark.read.parquet(path), *updated_df.columns) == rows

    assert (
        collect_sorted(answerer_b.refresh(updated_df), "dropped_ids", "regenerated")
        == [([], False)] * 3
    )
    assert call_log.take() == []


def write_delivery(path: Path, *lines: tuple[str, dict]) -> str:
    rows = [
        {"line_id": line_id, "entity": entity, "line": json.dumps(record)}
        for line_id, (entity, record) in enumerate(lines)
    ]
    pq.write_table(make_arrow_table(TABLES["dump_lines"], rows), path)
    return str(path)


def test_delivered_row_replaces_all_duplicates_of_its_key(
    spark, no_shortcuts, tmp_path
):
    write_tables(tmp_path, {"businesses": LISTINGS, "reviews": REVIEWS[:2] * 200})
    raw_paths = f"{tmp_path}/businesses.parquet", f"{tmp_path}/reviews.parquet"
    delivery_path = write_delivery(
        tmp_path / "lines.parquet", ("review", {"review_id": "a1"})
    )
    assert (
        publish_delivery(spark, *raw_paths, delivery_path, f"{tmp_path}/gold")["review"]
        == 1 + 200
    )


def test_published_delivery_matches_full_rebuild_from_merged_tables(spark, sample_dir):
    conn = connect_duckdb(sample_dir)
    for table, key, ingest in (
        ("businesses", "business_id", documents.ingest_business_dump),
        ("reviews", "review_id", documents.ingest_review_dump),
    ):
        conn.register("delivered", ingest(spark, sample_dir).drop("line_id").toArrow())
        upsert_sql = (
            f"FROM {table} ANTI JOIN delivered USING ({key}) UNION ALL FROM delivered"
        )
        conn.sql(f"CREATE TABLE all_{table} AS {upsert_sql}")
        conn.sql(f"CREATE OR REPLACE VIEW {table} AS FROM all_{table}")
    actual = documents.delivery_to_published_gold(spark, sample_dir).toArrow()
    expected = conn.sql(ALL_DOCUMENTS).to_arrow_table().select(actual.column_names)
    assert diff_results(actual, expected) == ""
