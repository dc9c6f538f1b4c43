"""Tests that streams match the batch result regardless of batching, arrival order and restarts."""

import random
from dataclasses import dataclass, field

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import make_arrow_table, connect_duckdb, diff_results
from townvoice.models.encoders import word_encoder
from townvoice.operators.embedding import with_arrays
from townvoice.plans import streams_sql
from townvoice.plans.inputs import PlanInputs
from townvoice.schemas import TABLES
from townvoice.sources.tables import Table
from townvoice.streaming import dashboard, documents, search
from townvoice.streaming.arrivals import Schedule, await_all, read_parquet_stream


@dataclass(frozen=True)
class CrashingTable(Table):
    """Table that fails after writing its second batch, before the stream can commit it."""

    batches: list = field(default_factory=list)

    def merge(self, df, origin=None) -> None:
        super().merge(df, origin)
        self._note(df)

    def append(self, df, batch=None) -> None:
        super().append(df, batch)
        self._note(df)

    def _note(self, df) -> None:
        self.batches.append(df)
        if len(self.batches) == 2:
            raise RuntimeError("power cut")


def start_documents(data, stream, table, schedule):
    return documents.stream_review_documents(
        stream, data["businesses"], table, schedule
    )


def start_vectors(data, stream, table, schedule):
    encoder = word_encoder()
    return documents.stream_review_vectors(
        stream, data["businesses"], table, encoder, schedule
    )


def start_changes(data, stream, table, schedule):
    if not table.exists():
        table.replace(data["reviews"].distinct())
    return documents.stream_review_changes(stream, table, schedule)


def start_requests(data, stream, table, schedule):
    return search.stream_search_requests(
        stream, data.indexed_corpora(), table, schedule
    )


def start_matches(data, stream, table, schedule):
    return search.stream_saved_search_matches(
        stream, data["search_requests"], table, schedule
    )


def adapt_stream_job(job):
    return lambda _, stream, table, schedule: job(stream, table, schedule)


# Maps each expected result name to (input table, output key, start function).
STREAMS = {
    "REVIEW_DOCUMENTS": ("reviews", ("document_id",), start_documents),
    "REVIEW_VECTORS": ("reviews", ("document_id",), start_vectors),
    "REVIEW_CHANGES": ("review_changes", ("review_id",), start_changes),
    "BUSINESS_KPIS": (
        "reviews",
        dashboard.KPI_KEY,
        adapt_stream_job(dashboard.stream_business_kpis),
    ),
    "RECENT_FEEDBACK": (
        "reviews",
        dashboard.FEEDBACK_KEY,
        adapt_stream_job(dashboard.stream_recent_feedback),
    ),
    "COMPLAINT_ALERTS": (
        "reviews",
        dashboard.ALERT_KEY,
        adapt_stream_job(dashboard.stream_complaint_alerts),
    ),
    "CHAT_QUESTIONS": (
        "chat_turns",
        search.QUESTION_KEY,
        adapt_stream_job(search.stream_chat_questions),
    ),
    "SEARCH_REQUESTS": ("search_requests", search.RESULT_KEY, start_requests),
    "SAVED_SEARCH_MATCHES": ("review_vectors", search.MATCH_KEY, start_matches),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_from_checkpoint_after_crash(spark, odd_dir, tmp_path, name):
    source, key, start_query = STREAMS[name]
    rows = generate_edge_case_rows()[source]
    input_dir = tmp_path / "inbox"
    random.Random(0).shuffle(rows)
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            make_arrow_table(TABLES[source], rows[part::3]),
            input_dir / f"{part}.parquet",
        )

    data = PlanInputs(spark, odd_dir)
    table = CrashingTable(spark, f"{tmp_path}/table", key)
    stream = read_parquet_stream(
        spark, str(input_dir), TABLES[source], files_per_batch=1
    )
    schedule = Schedule(f"{tmp_path}/checkpoint")
    with pytest.raises(Exception, match="power cut"):
        start_query(data, stream, table, schedule).awaitTermination()
    start_query(data, stream, table, schedule).awaitTermination()

    assert len(table.batches) == 4
    expected = (
        connect_duckdb(odd_dir)
        .sql(getattr(streams_sql, f"STREAM_{name}"))
        .to_arrow_table()
    )
    actual = spark.read.parquet(table.path).select(expected.column_names)
    actual = with_arrays(actual) if "embedding" in actual.columns else actual
    assert diff_results(actual.toArrow(), expected) == ""


def test_await_all_stops_other_queries_when_one_fails(spark, odd_dir, tmp_path):
    def fail_batch(_) -> None:
        raise RuntimeError("power cut")

    reviews = PlanInputs(spark, odd_dir).stream("reviews")
    healthy_query = Schedule(f"{tmp_path}/sound", "1 second").start(
        reviews, lambda batch: batch.count()
    )
    failing_query = Schedule(f"{tmp_path}/failing", "1 second").start(
        reviews, fail_batch
    )
    with pytest.raises(Exception, match="power cut"):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive
