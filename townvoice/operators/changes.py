"""Process change data capture (CDC) feeds that may contain duplicate, late or invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from townvoice.operators.distribution import lookup_join
from townvoice.operators.documents import listing_headers, rewrite_review_text
from townvoice.operators.ranking import top_n

UPSERT = "upsert"
DELETE = "delete"

# Columns that order the changes to a row, most significant first.
CHANGE_VERSION_COLUMNS = ("changed_at", "change_id")


def with_change_version(df: DataFrame) -> DataFrame:
    """Add null `CHANGE_VERSION_COLUMNS` if missing, so that feeds never have to add them."""
    if "change_id" in df.columns:
        return df
    return df.selectExpr(
        "*", "CAST(null AS timestamp_ntz) changed_at", "bigint(null) change_id"
    )


def _invalid_reason(id_column: str) -> Column:
    is_known_op = coalesce(col("op").isin(UPSERT, DELETE), lit(False))
    return when(isnull(id_column), "missing_id").when(~is_known_op, "unknown_op")


def invalid_changes(changes: DataFrame, id_column: str) -> DataFrame:
    """Return the deduplicated invalid changes with their rejection ``reason``."""
    return (
        changes.withColumn("reason", _invalid_reason(id_column))
        .dropna(subset="reason")
        .distinct()
    )


def latest_changes(changes: DataFrame, id_column: str) -> DataFrame:
    """Return the latest valid change per id, breaking ties by the highest ``change_id``."""
    latest_first = [desc(name) for name in CHANGE_VERSION_COLUMNS]
    valid_changes = changes.filter(_invalid_reason(id_column).isNull())
    return top_n(valid_changes, [id_column], latest_first, 1).drop("rank")


def unapplied_changes(
    latest: DataFrame, stored: DataFrame, id_column: str
) -> DataFrame:
    """Return the `latest` changes that are newer than the stored rows and tombstones."""
    if not set(CHANGE_VERSION_COLUMNS) <= set(stored.columns):
        return latest
    version = struct(*CHANGE_VERSION_COLUMNS)
    applied_versions = stored.dropna(subset="change_id").select(
        id_column, version.alias("applied")
    )
    joined = latest.join(applied_versions, id_column, "left")
    return joined.filter(isnull("applied") | (version > col("applied"))).drop("applied")


def _changed_headers(business_changes: DataFrame) -> DataFrame:
    """Return the new `listing_headers` of each business in a feed, with null fields for deletes."""
    upsert_columns = {
        name: when(col("op") == UPSERT, col(name))
        for name in ("name", "city", "state", "categories")
    }
    return listing_headers(
        latest_changes(business_changes, "business_id").withColumns(upsert_columns)
    )


def refresh_stale_review_documents(
    documents: DataFrame, business_changes: DataFrame
) -> DataFrame:
    """Return the review documents made stale by listing changes, deduplicated and rewritten.

    ``old_business_name`` holds the previous name. Reviews of a deleted business are kept, without
    its name, location and category.
    """
    headers = _changed_headers(business_changes)
    fields = headers.drop("business_id").columns
    updates = headers.select("business_id", struct(*fields).alias("new"))
    affected = lookup_join(documents, updates, ["business_id"], "review_id", "inner")
    stale = affected.filter(struct(*fields) != col("new")).distinct()
    refreshed = stale.withColumns(
        {
            "old_business_name": col("business_name"),
            **{f: col("new")[f] for f in fields},
        }
    )
    return rewrite_review_text(refreshed).select(
        *documents.columns, "old_business_name"
    )
