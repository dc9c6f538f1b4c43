"""Index a store's reviews by business so that backfill reads only the requested businesses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from townvoice.jobs.derived import follow, is_current
from townvoice.schemas import REVIEW
from townvoice.sources.layouts import Keys
from townvoice.sources.stores import get_business_index
from townvoice.sources.tables import Table, union_with_tombstones
from townvoice.sources.workspace import materialize

_COLUMNS = ("business_id", "document_id", "stars", "sentiment")


def _entries(documents: DataFrame) -> DataFrame:
    reviews = documents.filter(
        (col("document_type") == REVIEW) & isnotnull("business_id")
    )
    return reviews.select(*_COLUMNS).distinct()


def update_business_index(store: Table) -> None:
    """Sync the business index with its review store. This is a no-op for listing stores."""
    index = get_business_index(store)
    documents = store.read()

    def compute_updates(changes: DataFrame) -> DataFrame:
        upserts = materialize(
            _entries(Keys.of(changes.select("document_id")).select(documents))
        )
        deleted_keys = (
            changes.select(*index.key).dropna().subtract(upserts.select(*index.key))
        )
        return union_with_tombstones(upserts, deleted_keys)

    if set(_COLUMNS) <= set(documents.columns):
        follow(index, [store], lambda: _entries(documents), compute_updates)


def read_business_index(store: Table) -> DataFrame | None:
    """Read the index, or return None if it is missing or stale (e.g. after an interrupted job)."""
    index = get_business_index(store)
    return index.read() if index.exists() and is_current(index, store) else None
