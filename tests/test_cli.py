"""End-to-end CLI tests, from raw tables to generated answers."""

from pathlib import Path

import pytest

from tests.support import connect_duckdb
from townvoice.cli import main
from townvoice.jobs.vectors import StoreError
from townvoice.plans.changes_sql import CHANGED_REVIEWS
from townvoice.sources.stores import get_vector_store
from townvoice.sources.tables import Table


def test_commands_run_end_to_end(spark, odd_dir, tmp_path, capsys):
    raw_paths = [f"{odd_dir}/businesses.parquet", f"{odd_dir}/reviews.parquet"]
    gold = f"{tmp_path}/gold"
    stores = f"{tmp_path}/stores"
    hits = f"{tmp_path}/hits"
    query_args = ["--question", "slow staff", "--top-k", "2", "--min-stars", "2"]
    main(["validate", *raw_paths, f"{tmp_path}/failures"])
    main(["build-gold", *raw_paths, gold])
    main(["build-chunks", gold, f"{tmp_path}/chunks"])
    main(["build-stores", gold, stores])
    main(["verify-stores", gold, stores])
    main(["--output", hits, "search", stores, *query_args])
    assert [hit.rating >= 2 for hit in Table(spark, hits).read().collect()] == [
        True,
        True,
    ]

    main(["--output", f"{tmp_path}/found", "find", gold, "%"])
    main(["--output", f"{tmp_path}/pages", "dashboard", gold])
    assert [
        spark.read.parquet(f"{tmp_path}/{n}").count() for n in ("found", "pages")
    ] == [49, 49]
    main(["--output", f"{tmp_path}/portal", "portal", gold, "%"])
    main(["--output", f"{tmp_path}/page", "page", gold, "--business-id", "b00"])
    portal, page = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("portal", "page")
    )
    assert (
        portal.filter("business_id = 'b00'").first().archive_ids
        == page.first().archive_ids
    )

    capsys.readouterr()
    main(["ask", stores, f"{tmp_path}/answers", *query_args])
    ask_output = capsys.readouterr().out
    assert "REVIEW 2" in ask_output
    main(["run-all", *raw_paths, str(tmp_path), *query_args])
    assert capsys.readouterr().out == ask_output
    main(["update-answers", stores, f"{tmp_path}/answers", *query_args])
    assert "regenerated | false" in capsys.readouterr().out
    batch_args = ["--questions", f"{odd_dir}/search_requests.parquet"]
    main(["ask", stores, f"{tmp_path}/answers", *batch_args])
    assert Table(spark, f"{tmp_path}/answers", ("query_id",)).read().count() == 1 + 70


def test_tables_built_from_dump_are_updated_incrementally(spark, odd_dir, tmp_path):
    raw = f"{tmp_path}/raw"
    gold = f"{tmp_path}/gold"
    stores = f"{tmp_path}/stores"
    feed_paths = [
        f"{odd_dir}/business_changes.parquet",
        f"{odd_dir}/review_changes.parquet",
    ]
    main(["ingest", f"{odd_dir}/dump_lines.parquet", raw])
    main(["build-gold", f"{raw}/businesses", f"{raw}/reviews", gold])
    main(["build-stores", gold, stores])
    main(["update-gold", *feed_paths, gold])
    with pytest.raises(StoreError):
        main(["verify-stores", gold, stores])
    main(["update-stores", gold, stores])
    main(["verify-stores", gold, stores])

    stream_source = f"{odd_dir}/reviews.parquet"
    main(
        [
            "follow",
            f"{raw}/businesses",
            stream_source,
            gold,
            stores,
            f"{tmp_path}/checkpoint",
        ]
    )
    main(["verify-stores", gold, stores])
    stored = {
        row.review_id
        for row in get_vector_store(spark, stores, "review").read().collect()
    }
    current = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT review_id FROM ({CHANGED_REVIEWS})")
        .fetchall()
    )
    assert stored == {"d0", "d1", "d2", *(review_id for (review_id,) in current)}


def test_publish_combines_dump_with_raw_tables(spark, odd_dir, tmp_path):
    inputs = [
        f"{odd_dir}/{name}.parquet" for name in ("businesses", "reviews", "dump_lines")
    ]
    main(["publish", *inputs, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/review_documents").count() == 954 + 3


def test_precomputed_pages_and_index_serve_single_requests(
    spark, odd_dir, tmp_path, capsys
):
    raw_paths = [f"{odd_dir}/businesses.parquet", f"{odd_dir}/reviews.parquet"]
    gold, pages, shard, index, empty_dir = (f"{tmp_path}/{name}" for name in "abcde")
    Path(empty_dir).mkdir()
    main(["build-pages", *raw_paths, pages])
    main(["follow-pages", empty_dir, empty_dir, pages, f"{tmp_path}/checkpoint"])
    for lookup_args in (["--business-id", "b00"], ["--term", "palace"]):
        main(["look-up", pages, *lookup_args])
        assert "archive_ids" in capsys.readouterr().out

    main(["build-gold", *raw_paths, gold])
    main(["build-index", gold, shard, "--offset", "893"])
    main(["combine-indexes", raw_paths[0], index, shard])
    main(["update-index", empty_dir, empty_dir, index])
    main(["search-index", index, "--question", "slow staff"])
    assert capsys.readouterr().out.count("doc_rev_") == 7


def test_plans_run_by_name(spark, odd_dir, capsys):
    main(["plan", odd_dir, "dashboard.review_coverage"])
    assert "954" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["plan", odd_dir, "dashboard.nothing"])
