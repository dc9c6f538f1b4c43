"""Test the output and failure recovery of build and merge jobs."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import current_timestamp, expr, lit

from tests.support import (
    CallLog,
    list_data_files,
    make_df,
    recording_encoder,
    collect_sorted,
)
from townvoice.jobs import vectors
from townvoice.jobs.changes import (
    apply_changes,
    fan_out_listing_changes,
    upsert_review_documents,
)
from townvoice.jobs.ingest import validate_raw_tables
from townvoice.jobs.search import text_search
from townvoice.jobs.vectors import (
    StoreError,
    build_vector_store,
    open_stores,
    refresh_vector_store,
    verify_vector_store,
)
from townvoice.models.encoders import word_encoder
from townvoice.operators.documents import business_documents, review_documents
from townvoice.operators.embedding import build_vector_table, merge_vector_tables
from townvoice.operators.kpis import business_dashboard
from townvoice.plans.inputs import LOAD_TIME
from townvoice.schemas import REVIEWS
from townvoice.sources.stores import (
    get_quarantine_table,
    get_gold_table,
    get_vector_store,
)
from townvoice.sources.tables import Table
from townvoice.streaming.arrivals import Schedule, await_all, read_parquet_stream
from townvoice.streaming.documents import stream_review_documents, stream_review_vectors

TEXTS = {"r1": "apple", "r2": "berry", "r3": "cherry", "r4": "damson"}


@pytest.fixture
def businesses(spark):
    return make_df(spark, "businesses", [{"business_id": "b", "name": "Orchard"}])


@pytest.fixture
def gold(spark, businesses, tmp_path) -> Table:
    """A gold review table with one file per review."""
    rows = [
        {"review_id": key, "business_id": "b", "text": text}
        for key, text in TEXTS.items()
    ]
    documents = review_documents(make_df(spark, "reviews", rows), businesses, LOAD_TIME)
    table = get_gold_table(spark, str(tmp_path), "review")
    table.replace(documents.repartitionByRange(len(TEXTS), "review_id"))
    return table


@pytest.fixture
def store(spark, tmp_path) -> Table:
    return get_vector_store(spark, str(tmp_path), "review")


@pytest.fixture
def journal(tmp_path) -> CallLog:
    return CallLog(tmp_path / "journal")


def work_folder(table: Table, name: str) -> Path:
    return Path(table.path).with_name(f"_{Path(table.path).name}.work") / name


def encoded_words(call_log: CallLog) -> list[str]:
    return sorted(text.split()[-1] for text in call_log.take())


def change(number: int, day: int, op: str | None, **values) -> dict:
    return {
        "change_id": number,
        "changed_at": datetime(2024, 1, day),
        "op": op,
        **values,
    }


def test_validation_stores_failing_ids(spark, odd_dir, tmp_path):
    failures = Table(spark, str(tmp_path))
    paths = f"{odd_dir}/businesses.parquet", f"{odd_dir}/reviews.parquet"
    validate_raw_tables(spark, *paths, failures)
    failures_by_id = {row.id: row.failures for row in failures.read().collect()}
    assert failures_by_id["r0"]["repeated_row"] == 10
    assert all(
        violations and all(violations.values())
        for violations in failures_by_id.values()
    )


def test_failed_build_preserves_existing_store_and_resumes_on_retry(
    gold, store, journal
):
    assert build_vector_store(gold, store, word_encoder(), max_records=1) == 1
    with pytest.raises(Exception, match="broke down"):
        build_vector_store(
            gold, store, recording_encoder(journal, fail_on="cherry"), part_bytes=1
        )
    assert encoded_words(journal) == ["apple", "berry"]
    assert store.read().count() == 1

    assert (
        build_vector_store(gold, store, recording_encoder(journal), part_bytes=1) == 4
    )
    assert encoded_words(journal) == ["cherry", "damson"]
    assert collect_sorted(store.read()) == collect_sorted(
        build_vector_table(gold.read(), word_encoder())
    )
    assert not list(work_folder(store, "pending").iterdir())
    assert not list(Path(store.path).parent.rglob("_temporary"))

    build_vector_store(gold, store, recording_encoder(journal), part_bytes=1)
    assert journal.take() == []


def test_build_resumes_after_cluster_resize(gold, store, journal, monkeypatch):
    monkeypatch.setattr(vectors, "MIN_PART_BYTES", 1)
    with pytest.raises(Exception, match="broke down"):
        build_vector_store(gold, store, recording_encoder(journal, fail_on="damson"))
    monkeypatch.setattr(type(gold.spark.sparkContext), "defaultParallelism", 3)
    for _ in range(2):
        assert build_vector_store(gold, store, recording_encoder(journal)) == 4
    assert encoded_words(journal) == list(TEXTS.values())


def test_orphaned_build_output_is_marked_for_retention_cleanup(gold, store):
    work_folder(store, "pending/killed/_temporary").mkdir(parents=True)
    build_vector_store(gold, store, word_encoder())
    (orphaned_dir,) = Path(store.path).parent.rglob("_temporary")
    assert any(orphaned_dir.is_relative_to(folder) for folder in store.superseded())


def test_search_encodes_only_queries_and_reads_text_only_for_hits(
    spark, gold, store, journal, no_shortcuts, tmp_path
):
    build_vector_store(gold, store, recording_encoder(journal), part_bytes=1)
    assert encoded_words(journal) == list(TEXTS.values())
    queries = spark.range(20).selectExpr("id AS query_id", "'cherry' AS question")
    hits = text_search(
        spark, queries, str(tmp_path), recording_encoder(journal), top_k=1
    )
    for file in Path(store.path).glob("*.parquet"):
        if pq.read_table(file)["review_id"].to_pylist() != ["r3"]:
            file.write_text("made up to be unreadable")
    assert [text.split()[-1] for (text,) in collect_sorted(hits, "document_text")] == [
        "cherry"
    ] * 20
    assert journal.take() == ["cherry"] * 20


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.limit(3), "number of vectors"),
        (lambda df: df.withColumn("document_id", lit("x")), "documents that have one"),
        (lambda df: df.withColumn("embedding", expr("array(1F)")), "dimension"),
        (
            lambda df: df.withColumn("embedding", expr("array_repeat(1F, 384)")),
            "lengths",
        ),
    ],
)
def test_verification_detects_corrupt_store(gold, store, damage, complaint):
    store.replace(damage(build_vector_table(gold.read(), word_encoder())))
    with pytest.raises(StoreError, match=complaint):
        verify_vector_store(gold, store, word_encoder())


def test_encoder_output_must_match_declared_dimension(gold):
    with pytest.raises(Exception, match=r"gave \(\d+, 384\)"):
        build_vector_table(gold.read(), replace(word_encoder(), dimension=8)).collect()


def test_merge_rejects_mismatched_vector_dimensions(spark):
    tables = [
        make_df(spark, "embedding array<float>", [([1.0] * dim,)]) for dim in (2, 3)
    ]
    with pytest.raises(Exception, match="differ in dimension"):
        merge_vector_tables(*tables).collect()


def test_search_requires_encoder_used_to_build_store(spark, gold, store, tmp_path):
    build_vector_store(gold, store, word_encoder())
    hits = text_search(spark, "CHERRY?", str(tmp_path), word_encoder(), top_k=1)
    assert collect_sorted(hits, "document_id") == [("doc_rev_r3",)]
    with pytest.raises(ValueError, match="built with encoder word-counts-384"):
        text_search(spark, "cherry", str(tmp_path), word_encoder(count_repeats=False))
    with pytest.raises(TypeError, match="town"):
        text_search(spark, "cherry", str(tmp_path), word_encoder(), town="Alder")


def test_open_stores_skips_missing_store_and_raises_on_corrupt_store(
    spark, store, tmp_path
):
    assert list(open_stores(spark, str(tmp_path))) == []
    Path(store.path).mkdir()
    Path(store.path, "part-0.parquet").write_text("made up to be unreadable")
    with pytest.raises(Exception, match="(?i)parquet"):
        open_stores(spark, str(tmp_path))


def test_upsert_is_idempotent_and_ignores_stale_changes(spark, gold, businesses):
    initial = [
        change(5, 9, "upsert", review_id="r1", text="new"),
        change(6, 9, "delete", review_id="r2"),
        change(7, 9, "drop", review_id="r3"),
        change(8, 9, "delete"),
    ]
    late = [
        change(n, 1, "upsert", review_id=key, text="old")
        for n, key in [(9, "r1"), (10, "r2")]
    ]
    for feed in (initial, initial, late):
        upsert_review_documents(
            gold, make_df(spark, "review_changes", feed), businesses
        )
        stored = collect_sorted(gold.read(), "review_id", "change_id")
        assert stored == [("r1", 5), ("r3", None), ("r4", None)]
        gold.compact()
    quarantined = collect_sorted(
        get_quarantine_table(gold).read(), "change_id", "reason"
    )
    assert quarantined == [(7, "unknown_op"), (8, "missing_id")]


def test_listing_rename_propagates_to_reviews_idempotently(spark, gold):
    feed = [change(1, 1, "upsert", business_id="b", name="Grove")]
    changes = make_df(spark, "business_changes", feed)
    original_texts = collect_sorted(gold.read(), "document_text")
    assert fan_out_listing_changes(gold, changes).count() == len(TEXTS)
    expected = [(text.replace("Orchard", "Grove"),) for (text,) in original_texts]
    assert collect_sorted(gold.read(), "document_text") == expected
    assert fan_out_listing_changes(gold, changes).isEmpty()


def test_stale_listing_change_does_not_propagate_to_reviews(
    spark, gold, businesses, tmp_path
):
    get_gold_table(spark, str(tmp_path), "business").replace(
        business_documents(businesses)
    )
    for change_id, day, name in [(1, 9, "Grove"), (2, 1, "Outdated")]:
        feed = [change(change_id, day, "upsert", business_id="b", name=name)]
        feeds = make_df(spark, "business_changes", feed), make_df(
            spark, "review_changes", []
        )
        apply_changes(str(tmp_path), *feeds)
        assert set(collect_sorted(gold.read(), "business_name")) == {("Grove",)}


def test_refresh_encodes_only_new_texts_and_matches_full_rebuild(
    spark, gold, store, businesses, journal
):
    build_vector_store(gold, store, word_encoder())
    feed = [
        change(1, 1, "upsert", review_id="r1", business_id="b", text="apricot"),
        change(
            2,
            1,
            "upsert",
            review_id="r2",
            business_id="b",
            text="berry",
            user_id="someone",
        ),
        change(3, 1, "delete", review_id="r3"),
        change(4, 1, "upsert", review_id="r5", text="elder"),
    ]
    upsert_review_documents(
        gold, make_df(spark, "review_changes", feed), businesses, LOAD_TIME
    )
    applied_changes = refresh_vector_store(gold, store, recording_encoder(journal))
    actions = [
        action for _, action in collect_sorted(applied_changes, "document_id", "action")
    ]
    assert actions == ["update", "relabel", "delete", "insert"]
    assert encoded_words(journal) == ["apricot", "elder"]
    rebuilt = build_vector_table(gold.read(), word_encoder())
    assert collect_sorted(store.read(), *rebuilt.columns) == collect_sorted(rebuilt)

    paths_before = set(Path(store.path).rglob("*"))
    data_files_before = list_data_files(store)
    assert refresh_vector_store(gold, store, recording_encoder(journal)).isEmpty()
    assert set(Path(store.path).rglob("*")) == paths_before
    gold.replace(gold.read().withColumn("last_updated", current_timestamp()))
    assert refresh_vector_store(gold, store, recording_encoder(journal)).isEmpty()
    assert (
        list_data_files(store) == data_files_before and store.origin() == gold.version()
    )


def test_streams_do_not_reinsert_deleted_reviews_or_overwrite_edits(
    spark, gold, store, businesses, tmp_path
):
    feed = [
        change(1, 1, "delete", review_id="r1"),
        change(2, 1, "upsert", review_id="r2", text="edited"),
    ]
    upsert_review_documents(gold, make_df(spark, "review_changes", feed), businesses)
    build_vector_store(gold, store, word_encoder())
    incoming = [
        {"review_id": key, "text": text}
        for key, text in {**TEXTS, "r5": "elder"}.items()
    ]
    make_df(spark, "reviews", incoming).write.parquet(f"{tmp_path}/inbox")
    inputs = read_parquet_stream(spark, f"{tmp_path}/inbox", REVIEWS), businesses
    await_all(
        stream_review_documents(*inputs, gold, Schedule(f"{tmp_path}/one")),
        stream_review_vectors(
            *inputs, store, word_encoder(), Schedule(f"{tmp_path}/other")
        ),
    )
    for table in (gold, store):
        texts = collect_sorted(
            spark.read.parquet(table.path), "review_id", "document_text"
        )
        assert [text.split()[-1] for _, text in texts] == [
            "edited",
            "cherry",
            "damson",
            "elder",
        ]
