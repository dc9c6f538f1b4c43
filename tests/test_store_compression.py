"""Tests for Parquet compression of vector stores."""

import pyarrow.parquet as pq

from tests.support import list_data_files
from townvoice.sources.stores import get_vector_store


def test_vector_store_is_compressed_with_zstd(spark, tmp_path):
    store = get_vector_store(spark, str(tmp_path), "review")
    store.replace(spark.range(0, 10, 1, 1).selectExpr("string(id) AS document_id"))
    (name,) = list_data_files(store)
    assert (
        pq.read_metadata(f"{store.path}/{name}").row_group(0).column(0).compression
        == "ZSTD"
    )
