"""Incrementally maintained review summaries for business dashboard pages.

A *summary* holds the review stats of one ``business_id``, listed or not, and in ``newest`` the
candidate reviews for its page lists. Updates and deletes subtract the old values from the stats.
Stored reviews are read only when a review is removed from ``newest`` and older ones can backfill it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    inline,
    lit,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from townvoice.operators.documents import label_sentiment
from townvoice.operators.feedback import (
    LOG_LENGTH,
    PAGE_LISTS,
    latest_reviews,
    newest_first,
)
from townvoice.operators.kpis import (
    KPI_COLUMNS,
    sum_review_stats,
    business_review_stats,
    negate_review_stats,
    profile_columns,
    derive_kpis,
)
from townvoice.operators.ranking import collect_ranked_list, or_empty
from townvoice.sources.layouts import Keys
from townvoice.sources.tables import DELETED_COLUMN, SIGN_COLUMN
from townvoice.sources.workspace import materialize

RATING_COLUMNS = ("review_id", "business_id", "date", "stars")

_LIST_ITEM_COLUMNS = ("review_id", "review_date", "stars", "sentiment")


def _ratings(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    labelled = label_sentiment(reviews.dropna(subset="business_id"))
    return labelled.select("business_id", *_LIST_ITEM_COLUMNS, *extra_cols)


def _collect_latest_ratings(ratings: DataFrame) -> DataFrame:
    candidates = latest_reviews(ratings, "business_id", "sentiment", n=LOG_LENGTH)
    rank = row_number().over(Window.partitionBy("business_id").orderBy(*newest_first()))
    ranked_list = collect_ranked_list(struct(*_LIST_ITEM_COLUMNS)).alias("newest")
    return candidates.withColumn("rank", rank).groupBy("business_id").agg(ranked_list)


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Build a summary per business id from raw reviews that are already deduplicated."""
    ratings = _ratings(reviews)
    return business_review_stats(ratings).join(
        _collect_latest_ratings(ratings), "business_id"
    )


def update_summaries(
    summaries: DataFrame, changes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Apply review inserts and deletes, signed by `SIGN_COLUMN`, and return the changed summaries.

    `reviews` is the full table after the changes. Empty summaries are flagged in `DELETED_COLUMN`.
    """
    signed = (
        _ratings(changes, SIGN_COLUMN)
        .groupBy("business_id", *_LIST_ITEM_COLUMNS)
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
    )
    net_changes = materialize(signed.filter(col(SIGN_COLUMN) != 0))
    added, removed = (
        net_changes.filter(col(SIGN_COLUMN) == sign).drop(SIGN_COLUMN)
        for sign in (1, -1)
    )
    existing = materialize(Keys.of(net_changes.select("business_id")).select(summaries))
    retractions = business_review_stats(removed).select(
        "business_id", *negate_review_stats()
    )
    partial_stats = (
        existing.drop("newest")
        .unionByName(business_review_stats(added))
        .unionByName(retractions)
    )

    has_all = size("newest") == col("total_reviews")
    join_keys = ["business_id", "review_id"]
    list_items = existing.select(
        "business_id", inline("newest"), has_all.alias("has_all")
    )
    backfill_keys = Keys.of(
        list_items.filter("NOT has_all")
        .join(removed, join_keys, "left_semi")
        .select("business_id")
    )
    candidates = (
        list_items.join(removed, join_keys, "left_anti")
        .drop("has_all")
        .unionByName(added)
    )
    latest = _collect_latest_ratings(
        backfill_keys.exclude(candidates).unionByName(
            _ratings(backfill_keys.select(reviews))
        )
    )

    updated = (
        partial_stats.groupBy("business_id")
        .agg(*sum_review_stats())
        .join(latest, "business_id", "left")
    )
    # If ``newest`` holds every review, recompute the sum to clear float error from subtraction.
    recomputed_sum = aggregate(
        "newest.stars", lit(0.0), lambda acc, x: acc + zeroifnull(x)
    )
    star_sum = when(has_all, recomputed_sum).otherwise(col("star_sum"))
    return updated.withColumns(
        {"star_sum": star_sum, DELETED_COLUMN: col("total_reviews") == 0}
    )


def compose_pages(businesses: DataFrame, summaries: DataFrame) -> DataFrame:
    """Build each listing's page with its profile, `KPI_COLUMNS` and `PAGE_LISTS`."""

    def build_page_list(name: str) -> Column:
        length, sentiments = PAGE_LISTS[name]
        matching = F.filter(
            or_empty("newest"), lambda review: review["sentiment"].isin(sentiments)
        )
        return F.slice(matching["review_id"], 1, length).alias(name)

    kpis = derive_kpis(businesses.join(summaries, "business_id", "left"))
    return kpis.select(
        "business_id",
        *profile_columns(),
        *KPI_COLUMNS,
        *map(build_page_list, PAGE_LISTS)
    )
