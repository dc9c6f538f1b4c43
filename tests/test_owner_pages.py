"""Stored pages and postings match a full recomputation and serve point lookups without a scan."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    connect_duckdb,
    diff_results,
    make_df,
    rows_read,
    collect_sorted,
)
from townvoice.jobs.owner_pages import OwnerPages
from townvoice.operators.directory import search_businesses
from townvoice.operators.page_summaries import compose_pages, summarize_reviews
from townvoice.operators.trigrams import count_postings, build_trigram_postings
from townvoice.plans import changes_sql, streams_sql
from townvoice.plans.inputs import PlanInputs
from townvoice.schemas import TABLES
from townvoice.sources.tables import Table
from townvoice.streaming.arrivals import Schedule, read_parquet_stream
from townvoice.streaming.dashboard import stream_owner_pages

FEEDS = ("business_changes", "review_changes")


def test_stream_matches_batch_with_out_of_order_changes_and_partial_failures(
    spark, odd_dir, tmp_path, monkeypatch
):
    for name in FEEDS:
        rows = generate_edge_case_rows()[name]
        random.Random(0).shuffle(rows)
        (tmp_path / name).mkdir()
        for n in range(2):
            pq.write_table(
                make_arrow_table(TABLES[name], rows[n::2]),
                tmp_path / name / f"{n}.parquet",
            )
    inputs = PlanInputs(spark, odd_dir)
    owner_pages = OwnerPages(spark, f"{tmp_path}/pages")
    owner_pages.build(inputs["businesses"], inputs["reviews"])
    streams = [
        read_parquet_stream(spark, f"{tmp_path}/{name}", TABLES[name], 1)
        for name in FEEDS
    ]
    schedule = Schedule(f"{tmp_path}/checkpoint")
    original_merge = Table.merge
    failure_paths = [owner_pages.summaries.path, owner_pages.postings.path]

    def merge_then_fail(table, *args):
        original_merge(table, *args)
        if table.path in failure_paths:
            failure_paths.remove(table.path)
            raise RuntimeError("power cut")

    monkeypatch.setattr(Table, "merge", merge_then_fail)
    while failure_paths:
        with pytest.raises(Exception, match="power cut"):
            stream_owner_pages(*streams, owner_pages, schedule).awaitTermination()
    stream_owner_pages(*streams, owner_pages, schedule).awaitTermination()

    connection = connect_duckdb(odd_dir)
    expected_pages = (
        connection.sql(streams_sql.STREAM_OWNER_PAGES)
        .to_arrow_table()
        .drop_columns("term_ids")
    )
    assert (
        diff_results(
            spark.read.parquet(owner_pages.pages.path).toArrow(), expected_pages
        )
        == ""
    )
    expected_portal = connection.sql(changes_sql.GOLD_OWNER_PORTAL).to_arrow_table()
    assert (
        diff_results(
            owner_pages.browse(inputs["lookup_terms"]).toArrow(), expected_portal
        )
        == ""
    )
    expected_postings = build_trigram_postings(owner_pages.listings.read())
    assert collect_sorted(owner_pages.postings.read()) == collect_sorted(
        expected_postings
    )
    assert collect_sorted(owner_pages.trigram_counts.read()) == collect_sorted(
        count_postings(expected_postings)
    )


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> OwnerPages:
    """Build pages for 3,000 synthetic listings and 30,000 reviews, a third of them for one business."""
    names = ["Zanzibar Diner", *(f"Diner {n * 7919}" for n in range(1, 3000))]
    listings = [{"business_id": f"b{n}", "name": name} for n, name in enumerate(names)]
    reviews = spark.range(30_000).selectExpr(
        "concat('r', id) AS review_id",
        "concat('b', if(id % 3 = 0, 0, id % 3000)) AS business_id",
        "date_sub(DATE '2023-01-01', int(id div 10)) AS date",
        "double(id % 5 + 1) AS stars",
    )
    owner_pages = OwnerPages(
        spark, str(tmp_path_factory.mktemp("pages")), group_rows=100
    )
    owner_pages.build(make_df(spark, "businesses", listings), reviews)
    return owner_pages


def test_page_and_term_lookups_read_few_rows_and_skip_reviews(spark, large):
    with rows_read(spark) as read_counts:
        assert large.page("b1").first().total_reviews == 10
        assert collect_sorted(large.browse(" ZANZ%diner"), "business_id") == [("b0",)]
    assert {name.partition(".")[0] for name in read_counts} == {
        "pages",
        "listings",
        "postings",
        "trigram_counts",
    }
    assert max(read_counts.values()) <= 300

    terms = make_df(
        spark,
        "lookup_terms",
        [*enumerate(["iner 79", "7_1", "nowhere", None, "diner"])],
    )
    assert collect_sorted(large.find(terms)) == collect_sorted(
        search_businesses(large.listings.read(), terms)
    )


@pytest.mark.parametrize(
    ("change", "reads_its_reviews"),
    [
        ({"review_id": "r29997", "business_id": "b2", "date": date(2024, 1, 1)}, False),
        ({"review_id": "r0", "op": "delete"}, True),
    ],
)
def test_large_business_is_rescanned_only_when_recent_review_is_removed(
    spark, large, monkeypatch, change, reads_its_reviews
):
    change = {
        "change_id": 1,
        "changed_at": datetime(2024, 1, 1),
        "op": "upsert",
        **change,
    }
    with monkeypatch.context() as patch:
        patch.setattr(OwnerPages, "catch_up", lambda _: None)
        large.apply_changes(
            make_df(spark, FEEDS[0], []), make_df(spark, FEEDS[1], [change])
        )
    version_before = large.summaries.version()
    with rows_read(spark) as read_counts:
        large.catch_up()
    assert 0 <= read_counts["reviews"] - 9998 * reads_its_reviews <= 200
    assert large.summaries.changes_since(version_before).distinct().count() <= 4
    recomputed = compose_pages(
        large.listings.read(), summarize_reviews(large.reviews.read())
    )
    assert large.pages.read().exceptAll(recomputed).isEmpty()
    assert len(large.page("b0").first().archive_ids) == 100
