"""Build gold documents: searchable text and metadata for business listings and reviews."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    right,
    split,
    when,
)

from townvoice.functions.listings import document_id, is_open, primary_category
from townvoice.functions.ratings import sentiment
from townvoice.functions.text import format_labelled_columns, render_template
from townvoice.operators.distribution import lookup_join
from townvoice.operators.ranking import top_n
from townvoice.schemas import ATTRIBUTE_COLUMNS, BUSINESS, HOURS_COLUMNS, REVIEW

# Templates for `render_template`. The rendered text is the input to encoders and answer generators.
BUSINESS_TEMPLATE = """\
Business Name: {name:Unknown}
Primary Category: {primary_category:N/A}
Categories: {categories:N/A}
Location: {address}, {city}, {state} {postal_code}
Coordinates: Lat {latitude!n:N/A}, Lon {longitude!n:N/A}
Rating: {stars!n:N/A} stars ({review_count:0} reviews)
Price Range: {price_range:N/A}
Operating Status: {status}
Hours: {hours}
Features: {business_features}"""

REVIEW_TEMPLATE = """\
Review for {business_name:Unknown Business} ({city}, {state})
Category: {primary_category:N/A}
Review Rating: {stars!n:N/A} stars
Date: {review_date:N/A}
Sentiment: {sentiment}
Content: {text}"""


def _load_time(as_of: datetime | None) -> Column:
    return (current_timestamp() if as_of is None else lit(as_of)).alias("last_updated")


def parse_categories(businesses: DataFrame) -> DataFrame:
    """Add ``primary_category`` and ``category_list``. List items are not trimmed."""
    return businesses.withColumns(
        {
            "primary_category": primary_category(),
            "category_list": split("categories", ","),
        }
    )


def format_hours(businesses: DataFrame) -> DataFrame:
    """Add ``hours``, e.g. ``Monday: 9:0-17:0 | Sunday: 10:0-14:0``."""
    return businesses.withColumn(
        "hours", format_labelled_columns(HOURS_COLUMNS, ": ", " | ")
    )


def format_features(businesses: DataFrame) -> DataFrame:
    """Add ``business_features`` from raw attribute values, e.g. ``delivery=True, wifi=u'free'``."""
    return businesses.withColumn(
        "business_features", format_labelled_columns(ATTRIBUTE_COLUMNS, "=", ", ")
    )


def business_text(businesses: DataFrame) -> DataFrame:
    """Add each listing's ten-line profile as ``document_text``, plus the derived columns it uses."""
    formatted = format_features(format_hours(parse_categories(businesses))).withColumns(
        {
            "price_range": col(ATTRIBUTE_COLUMNS["pricerange"]),
            "status": when(is_open(), "Open").otherwise("Closed"),
        }
    )
    return formatted.withColumn("document_text", render_template(BUSINESS_TEMPLATE))


def business_documents(
    businesses: DataFrame, as_of: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one gold document per listing, passing through the columns in `keep`.

    ``last_updated`` is set to `as_of`, which defaults to the current timestamp.
    """
    return business_text(businesses).select(
        document_id(BUSINESS),
        "business_id",
        col("name").alias("business_name"),
        "address",
        "city",
        "state",
        "postal_code",
        "latitude",
        "longitude",
        "primary_category",
        "category_list",
        col("stars").alias("business_rating"),
        "review_count",
        "price_range",
        "is_open",
        "hours",
        "business_features",
        "document_text",
        lit(BUSINESS).alias("document_type"),
        _load_time(as_of),
        *keep,
    )


def label_sentiment(reviews: DataFrame) -> DataFrame:
    """Add ``sentiment`` and rename ``date`` to ``review_date`` to match the gold schema."""
    return reviews.withColumn("sentiment", sentiment()).withColumnRenamed(
        "date", "review_date"
    )


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reviews, assuming rows with the same id are identical.

    If `columns` is given, only those columns and the id are selected, which lets Spark use a hash
    aggregate instead of a sort. Otherwise the result stays partitioned by id, and a downstream
    join on the id reuses that partitioning.
    """
    if columns:
        return reviews.select("review_id", *columns).distinct()
    return reviews.dropDuplicates(["review_id"])


def listing_headers(businesses: DataFrame) -> DataFrame:
    """Select the listing columns that are denormalized into review documents."""
    name = col("name").alias("business_name")
    return businesses.select("business_id", name, "city", "state", primary_category())


def enrich_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join `listing_headers` onto reviews. The added columns are null if no business matches."""
    return lookup_join(
        reviews, listing_headers(businesses), ["business_id"], "review_id"
    )


def review_text(enriched_reviews: DataFrame) -> DataFrame:
    """Add ``document_text`` and ``review_length`` to enriched, sentiment-labelled reviews."""
    return enriched_reviews.withColumns(
        {
            "review_length": coalesce(length("text"), lit(0)).cast("long"),
            "document_text": render_template(REVIEW_TEMPLATE),
        }
    )


def review_documents(
    reviews: DataFrame,
    businesses: DataFrame,
    as_of: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one gold document per review row, including duplicates and orphaned reviews."""
    return review_text(label_sentiment(enrich_reviews(reviews, businesses))).select(
        document_id(REVIEW),
        "review_id",
        "business_id",
        "user_id",
        "business_name",
        "city",
        "state",
        "primary_category",
        "review_date",
        "stars",
        "sentiment",
        "review_length",
        "document_text",
        lit(REVIEW).alias("document_type"),
        _load_time(as_of),
        *keep,
    )


def as_listings(documents: DataFrame) -> DataFrame:
    """Map gold business documents back to the raw listing column names that reports expect."""
    listings = documents.withColumnsRenamed(
        {"business_name": "name", "business_rating": "stars"}
    )
    categories = array_join("category_list", ",")
    return listings.withColumn("categories", categories).drop(
        "primary_category", "category_list"
    )


def as_reviews(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Reconstruct raw reviews from gold review documents, passing through the columns in `keep`."""
    date = col("review_date").alias("date")
    text = _original_review_text()
    return documents.select(
        "review_id", "business_id", "user_id", date, "stars", text, *keep
    )


def _original_review_text() -> Column:
    return right("document_text", col("review_length").cast("int")).alias("text")


def rewrite_review_text(documents: DataFrame) -> DataFrame:
    """Re-render review documents after a metadata change, without reading the raw reviews."""
    return review_text(documents.select("*", _original_review_text())).drop("text")


def rating_of(documents: DataFrame) -> Column:
    """Return the stored business rating or review stars of documents or hits as ``rating``."""
    column_name = next(
        c for c in ("rating", "business_rating", "stars") if c in documents.columns
    )
    return col(column_name).alias("rating")


def preview_documents(
    documents: DataFrame, columns: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return `columns` and ``position`` for the first `n` documents ordered by id."""
    first_n = documents.orderBy("document_id").limit(n)
    ranked = top_n(first_n, ["document_type"], ["document_id"], n, rank="position")
    return ranked.select("document_type", "position", "document_id", *columns)
