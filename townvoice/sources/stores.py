"""Paths and layouts of the gold tables, chunk tables and vector stores for both corpora."""

from pyspark.sql import SparkSession

from townvoice.schemas import BYTE_CODES
from townvoice.sources.layouts import ParquetLayout
from townvoice.sources.tables import Table

# Documents are looked up by document_id, and the reviews of a changed business by business_id.
DOCUMENT_LAYOUT = ParquetLayout(
    order=("document_id",),
    probed=("document_id", "business_id"),
    bulky=("document_text", "embedding", BYTE_CODES),
    group_rows=4096,
)
BUSINESS_INDEX_LAYOUT = ParquetLayout(
    order=("business_id", "document_id"), probed=("business_id",)
)

_DOCUMENT_KEY = ("document_id",)


def _documents(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, _DOCUMENT_KEY, DOCUMENT_LAYOUT, tracked=DOCUMENT_LAYOUT.probed
    )


def get_gold_table(spark: SparkSession, gold_dir: str, corpus: str) -> Table:
    """Return the gold document table for a corpus."""
    return _documents(spark, f"{gold_dir}/{corpus}_documents")


def get_chunk_table(spark: SparkSession, chunk_dir: str, corpus: str) -> Table:
    """Return the document chunk table for a corpus."""
    return Table(spark, f"{chunk_dir}/{corpus}_chunks")


def get_vector_store(spark: SparkSession, store_dir: str, corpus: str) -> Table:
    """Return the vector store for a corpus: documents with ``embedding`` and `BYTE_CODES`."""
    return _documents(spark, f"{store_dir}/{corpus}_vectors")


def get_business_index(store: Table) -> Table:
    """Return the secondary index of document IDs by business, stored alongside a review store."""
    path = f"{store.path}_by_business"
    layout = BUSINESS_INDEX_LAYOUT
    return Table(store.spark, path, layout.order, layout, keeps_deletions=False)


def get_quarantine_table(table: Table) -> Table:
    """Return the sibling quarantine table for changes that could not be applied to `table`."""
    return Table(table.spark, f"{table.path}_quarantine", ("change_id",))
