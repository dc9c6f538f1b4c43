"""Clustering scales to more vectors by adding tasks rather than increasing task size."""

import numpy as np
import pytest
from townvoice.operators import clustering, distribution


def test_cached_points_preserve_small_partitions(spark, tmp_path, monkeypatch):
    vectors = spark.range(0, 400, 1, 40).selectExpr(
        "id", "array(float(id)) AS embedding"
    )
    vectors.write.parquet(f"{tmp_path}/vectors")
    monkeypatch.setattr(clustering, "POINT_SPLIT_BYTES", 1 << 20)
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with clustering.cached_points(spark.read.parquet(f"{tmp_path}/vectors")) as points:
        assert points.rdd.getNumPartitions() == 40
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


@pytest.fixture
def one_row_group(spark, tmp_path, monkeypatch):
    """Return 140,000 vectors in two clusters, in one unsplittable row group not treated as small."""
    monkeypatch.setattr(distribution, "_SMALLEST_SPLIT_BYTES", 1024)
    ids = spark.range(0, 140_000, 1, 1)
    vectors = ids.selectExpr("id", "array(float(id % 2), 1F) AS embedding")
    vectors.write.parquet(f"{tmp_path}/vectors")
    return spark.read.parquet(f"{tmp_path}/vectors")
