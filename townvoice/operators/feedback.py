"""Select the latest reviews per business or chain.

Inputs are review documents or raw reviews processed by `label_sentiment`. Reviews are not
deduplicated, so each duplicate gets its own rank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, when

from townvoice.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE
from townvoice.operators.ranking import (
    bucket_counts_per_level,
    collect_ranked_list,
    top_n,
)

RECENT_PER_SENTIMENT = 6
LOG_LENGTH = 100

# Dashboard review lists: column name -> (maximum length, included sentiments).
PAGE_LISTS = {
    "praise_ids": (RECENT_PER_SENTIMENT, [POSITIVE]),
    "complaint_ids": (RECENT_PER_SENTIMENT, [NEGATIVE]),
    "archive_ids": (LOG_LENGTH, [POSITIVE, NEUTRAL, NEGATIVE]),
}


def newest_first() -> list[Column]:
    """Return the sort order for all review lists: date descending with nulls last, then id."""
    return [desc_nulls_last("review_date"), col("review_id")]


def latest_reviews(reviews: DataFrame, *keys: str, n: int = 3) -> DataFrame:
    """Return the `n` latest reviews per group with their ``rank``.

    Null dates sort last and ties are broken by id. If the table is large enough that ranking needs
    multiple shuffles, text columns are dropped first and joined back afterwards.
    """
    valid_reviews = reviews.dropna(subset=keys)
    sort_order = newest_first()
    text_columns = [
        name for name in ("text", "document_text") if name in reviews.columns
    ]
    if not (text_columns and bucket_counts_per_level(reviews, n)):
        return top_n(valid_reviews, keys, sort_order, n)
    text_lookup = reviews.select("review_id", *text_columns).dropDuplicates(
        ["review_id"]
    )
    return top_n(valid_reviews.drop(*text_columns), keys, sort_order, n).join(
        text_lookup, "review_id", "left"
    )


def feedback_log(
    reviews: DataFrame, key: str = "business_id", n: int = LOG_LENGTH
) -> DataFrame:
    """Return the `n` latest reviews per `key` for the owner-facing review archive."""
    return latest_reviews(reviews, key, n=n)


def recent_reviews_by_sentiment(
    reviews: DataFrame, key: str = "business_id", n: int = RECENT_PER_SENTIMENT
) -> DataFrame:
    """Return the `n` latest positive and `n` latest negative reviews per `key`, ranked separately."""
    return latest_reviews(
        reviews.filter(col("sentiment") != NEUTRAL), key, "sentiment", n=n
    )


def recent_praise_and_complaints(
    reviews: DataFrame, key: str = "business_id", n: int = RECENT_PER_SENTIMENT
) -> DataFrame:
    """Return `recent_reviews_by_sentiment` with a display ``position``, positive reviews first."""
    display_window = Window.partitionBy(key).orderBy(
        col("sentiment") != POSITIVE, "rank"
    )
    return recent_reviews_by_sentiment(reviews, key, n).withColumn(
        "position", row_number().over(display_window)
    )


def page_list_candidates(reviews: DataFrame, key: str = "business_id") -> DataFrame:
    """Return the candidate reviews per `key` for all `PAGE_LISTS`, without text columns."""
    projected = reviews.select(key, "sentiment", "review_date", "review_id")
    return latest_reviews(projected, key, "sentiment", n=LOG_LENGTH).drop("rank")


def page_lists(reviews: DataFrame, key: str = "business_id") -> DataFrame:
    """Aggregate review ids into the `PAGE_LISTS` arrays per `key` in a single pass, newest first."""

    def collect_latest_ids(max_length: int, sentiments: list[str]) -> Column:
        matching_id = when(col("sentiment").isin(sentiments), col("review_id"))
        return F.slice(collect_ranked_list(matching_id), 1, max_length)

    rank = row_number().over(Window.partitionBy(key).orderBy(*newest_first()))
    ranked = page_list_candidates(reviews, key).withColumn("rank", rank)
    return ranked.groupBy(key).agg(
        *[collect_latest_ids(*spec).alias(name) for name, spec in PAGE_LISTS.items()]
    )
