"""Apply change data capture (CDC) feeds to tables, writing only the changed rows."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from townvoice.jobs.vectors import open_stores, refresh_vector_stores
from townvoice.models.encoders import Encoder
from townvoice.operators.changes import (
    CHANGE_VERSION_COLUMNS,
    DELETE,
    UPSERT,
    invalid_changes,
    refresh_stale_review_documents,
    unapplied_changes,
    latest_changes,
)
from townvoice.operators.documents import (
    as_listings,
    business_documents,
    review_documents,
)
from townvoice.schemas import BUSINESS, REVIEW
from townvoice.sources.layouts import Keys
from townvoice.sources.stores import get_quarantine_table, get_gold_table
from townvoice.sources.tables import DELETED_COLUMN, Table
from townvoice.sources.workspace import materialize

# Metadata stored on each row about the change that last wrote it.
CDC_METADATA_COLUMNS = (*CHANGE_VERSION_COLUMNS, DELETED_COLUMN)

ToStoredRows = Callable[[DataFrame], DataFrame]


def _prepare_upserts(
    table: Table, changes: DataFrame, id_column: str, to_stored_rows: ToStoredRows
) -> DataFrame:
    """Quarantine invalid changes and build a merge row for each id's latest change, if unapplied."""
    get_quarantine_table(table).merge(invalid_changes(changes, id_column))
    latest = latest_changes(changes, id_column).withColumn(
        DELETED_COLUMN, col("op") == DELETE
    )
    upserts = to_stored_rows(latest.drop("op"))
    if not table.exists():
        return upserts
    upserts, (key,) = materialize(upserts), table.key
    existing = Keys.of(upserts.select(key)).select(table.read(with_deleted=True))
    return unapplied_changes(upserts, existing, key)


def merge_changes(
    table: Table,
    changes: DataFrame,
    id_column: str,
    to_stored_rows: ToStoredRows = lambda df: df,
) -> None:
    """Merge the latest valid change per id into `table`, and quarantine invalid changes.

    Rows and tombstones record their change version, so replayed or out-of-order changes, even in a
    later feed, cannot overwrite a newer row or restore a deleted one.
    """
    table.merge(_prepare_upserts(table, changes, id_column, to_stored_rows))


def upsert_business_documents(
    gold: Table, changes: DataFrame, as_of: datetime | None = None
) -> None:
    """Merge listing inserts, updates and deletes into the gold business table."""
    merge_changes(
        gold,
        changes,
        "business_id",
        lambda df: business_documents(df, as_of, CDC_METADATA_COLUMNS),
    )


def _prepare_review_upserts(
    gold: Table, changes: DataFrame, businesses: DataFrame, as_of: datetime | None
) -> DataFrame:
    matched_businesses = Keys.of(changes.select("business_id")).select(businesses)
    return _prepare_upserts(
        gold,
        changes,
        "review_id",
        lambda df: review_documents(
            df, matched_businesses, as_of, CDC_METADATA_COLUMNS
        ),
    )


def upsert_review_documents(
    gold: Table,
    changes: DataFrame,
    businesses: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Merge review inserts, updates and deletes into the gold review table."""
    gold.merge(_prepare_review_upserts(gold, changes, businesses, as_of))


def _rebuild_stale_review_documents(
    gold_reviews: Table, business_changes: DataFrame
) -> DataFrame:
    affected_reviews = Keys.of(business_changes.select("business_id")).select(
        gold_reviews.read()
    )
    return refresh_stale_review_documents(affected_reviews, business_changes)


def fan_out_listing_changes(
    gold_reviews: Table, business_changes: DataFrame
) -> DataFrame:
    """Propagate listing changes to stale review documents and return the updated documents."""
    updated = materialize(
        _rebuild_stale_review_documents(gold_reviews, business_changes)
    )
    gold_reviews.merge(updated.drop("old_business_name"))
    return updated


def apply_changes(
    gold_dir: str,
    business_changes: DataFrame,
    review_changes: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Apply the business and review change feeds to the gold tables, with one merge per table.

    Reviews are enriched from the stored listings rather than the feed, since the feed may contain
    changes already superseded by earlier feeds.
    """
    spark = business_changes.sparkSession
    businesses = get_gold_table(spark, gold_dir, BUSINESS)
    reviews = get_gold_table(spark, gold_dir, REVIEW)
    upsert_business_documents(businesses, business_changes, as_of)
    listings = as_listings(businesses.read(with_deleted=True))
    changed_listings = Keys.of(business_changes.select("business_id")).select(listings)
    op = when(col(DELETED_COLUMN), DELETE).otherwise(UPSERT)
    refreshed = _rebuild_stale_review_documents(
        reviews, materialize(changed_listings.withColumn("op", op))
    )

    active_listings = listings.filter(~col(DELETED_COLUMN))
    upserts = materialize(
        _prepare_review_upserts(reviews, review_changes, active_listings, as_of)
    )
    refreshed_only = Keys.of(upserts.select("document_id")).exclude(
        refreshed.drop("old_business_name")
    )
    reviews.merge(upserts.unionByName(refreshed_only, allowMissingColumns=True))


def apply_changes_to_stores(
    gold_dir: str,
    store_dir: str,
    business_changes: DataFrame,
    review_changes: DataFrame,
    encoder: Encoder,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply both feeds to the gold tables and vector stores; return the ids of encoded documents.

    The result matches a full rebuild, but only new documents and those with changed text are
    encoded. This includes reviews of renamed or deleted businesses. Nothing is modified if
    `encoder` differs from the one that built the stores.
    """
    spark = business_changes.sparkSession
    open_stores(spark, store_dir, encoder)
    apply_changes(gold_dir, business_changes, review_changes, as_of)
    actions = refresh_vector_stores(spark, gold_dir, store_dir, encoder)
    return actions.filter(col("action").isin("insert", "update")).select("document_id")
