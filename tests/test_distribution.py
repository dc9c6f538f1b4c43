"""Test that skew handling spreads hot keys across partitions without changing results."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support import make_df, physical_plan, collect_sorted
from townvoice.operators import ranking
from townvoice.operators.components import connected_components
from townvoice.operators.distribution import (
    MAX_BROADCAST_ROWS,
    Salting,
    broadcast_if_small,
    lookup_join,
)
from townvoice.operators.feedback import feedback_log
from townvoice.operators.ranking import top_n
from townvoice.operators.slicing import slice_corpus


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame whose keys are one third 0, one third null and one third unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, 6000, 1, 12).withColumn("key", key)


@pytest.mark.parametrize("scatter_by", ["id", "key"], ids=["distinct rows", "copies"])
def test_shuffle_lookup_join_spreads_hot_and_null_keys(
    spark, skewed, no_shortcuts, configure, scatter_by
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lookup = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(skewed, lookup, ["key"], scatter_by)
    assert collect_sorted(joined) == collect_sorted(skewed.join(lookup, "key", "left"))
    partition_counts = joined.groupBy("key", spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 1500


def test_hot_key_salting_depends_on_shuffle_partitions_and_key_frequency(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "100"})
    key = "CASE WHEN id < 200 THEN -1 WHEN id < 3000 THEN -2 ELSE id END AS key"
    salting = Salting.measure(spark.range(10_000).selectExpr("id", key), ["key"], "id")
    assert {salts: len(keys) for salts, keys in salting.hot_hashes.items()} == {
        8: 1,
        128: 1,
    }


def test_broadcast_applies_only_within_row_threshold(skewed):
    assert broadcast_if_small(skewed, MAX_BROADCAST_ROWS) is not skewed
    assert broadcast_if_small(skewed, MAX_BROADCAST_ROWS + 1) is skewed


def test_top_n_limits_groups_before_shuffle_and_matches_multilevel(
    skewed, monkeypatch, capsys
):
    single_level = top_n(skewed, ["key"], [desc("id")], 4)
    single_level.explain()
    assert "row_number(), 4, Partial" in capsys.readouterr().out
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 10)
    assert collect_sorted(top_n(skewed, ["key"], [desc("id")], 4)) == collect_sorted(
        single_level
    )


def test_feedback_log_bounds_rows_per_task_with_many_splits_and_few_cores(
    spark, configure, monkeypatch, tmp_path
):
    source_df = spark.range(0, 6000, 1, 60).selectExpr(
        "string(id) AS review_id",
        "'busiest' AS business_id",
        "date_add(date'2020-01-01', int(id % 999)) AS review_date",
        "sha2(string(id), 512) AS text",
    )
    source_df.write.parquet(f"{tmp_path}/reviews")
    expected = collect_sorted(
        feedback_log(source_df, n=10), "rank", "review_id", "text"
    )
    configure({"spark.sql.files.maxPartitionBytes": "12k"})
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 50)
    reviews = spark.read.parquet(f"{tmp_path}/reviews")

    bucket_counts = [
        reviews.rdd.getNumPartitions(),
        *ranking.bucket_counts_per_level(reviews, 10),
        1,
    ]
    assert bucket_counts[0] >= 60 and len(bucket_counts) == 4
    assert all(
        10 * min(num_in, 60) / num_out <= 50
        for num_in, num_out in pairwise(bucket_counts)
    )
    log = feedback_log(reviews, n=10)
    assert collect_sorted(log, "rank", "review_id", "text") == expected
    scans = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(log))
    assert len(scans) == 2 and not any(
        "text" in scan and "date" in scan for scan in scans
    )


def test_slices_cover_corpus_dominated_by_one_duplicate_document(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [f"d{n}" for n in range(50)] + ["d25"] * 80 + ["d😀", "d！"]
    documents = make_df(
        spark, "document_id string, text string", [(i, i * 2) for i in ids]
    )
    slices = [
        slice_corpus(documents, *bounds) for bounds in [(40, 0), (40, 40), (0, 80)]
    ]
    actual = [
        row
        for df in slices
        for row in collect_sorted(df, "position", "document_id", "text")
    ]
    assert actual == [(position, i, i * 2) for position, i in enumerate(sorted(ids))]
    assert slice_corpus(documents, 5, offset=500).isEmpty()


def test_connected_components_handles_region_too_large_for_one_task(spark):
    chain = [("big", f"n{n:03d}", f"n{n + 1:03d}") for n in range(150)]
    star = [("big", "hub", f"s{n}") for n in range(30)]
    edges = chain + star + [("small", "x", "y"), ("small", "p", "q")]
    random.Random(0).shuffle(edges)
    graph = make_df(spark, "region string, source string, target string", edges)
    component_ids = dict(collect_sorted(connected_components(graph, edges_per_task=25)))
    assert all(
        component_ids[source] == component_ids[target] for _, source, target in edges
    )
    assert len(set(component_ids.values())) == 4
