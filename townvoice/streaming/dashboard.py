"""Streaming jobs for the owner dashboard. Results do not depend on batching or arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from townvoice.functions.ratings import percent
from townvoice.jobs.owner_pages import OwnerPages
from townvoice.operators.documents import label_sentiment
from townvoice.operators.feedback import recent_reviews_by_sentiment
from townvoice.operators.kpis import KPI_COLUMNS, derive_kpis, aggregate_review_stats
from townvoice.sources.layouts import Keys
from townvoice.sources.tables import DELETED_COLUMN, Table
from townvoice.streaming.arrivals import Schedule
from townvoice.streaming.documents import deduplicate_review_stream

KPI_KEY = ("business_id",)
ALERT_KEY = ("business_id", "week_start")
FEEDBACK_KEY = ("business_id", "sentiment", "rank")


def _select_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "business_id", "stars", "date").dropna(
        subset="business_id"
    )


def stream_business_kpis(
    reviews: DataFrame, kpis: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert each business's KPIs and ``latest_date`` into a table keyed by `KPI_KEY`."""
    review_stats = (
        deduplicate_review_stream(_select_ratings(reviews))
        .groupBy(*KPI_KEY)
        .agg(*aggregate_review_stats(), F.max("date").alias("latest_date"))
    )
    kpi_updates = derive_kpis(review_stats).select(
        *KPI_KEY, *KPI_COLUMNS, "latest_date"
    )
    return schedule.merge(kpi_updates, kpis)


def stream_complaint_alerts(
    reviews: DataFrame, alerts: Table, schedule: Schedule, min_complaints: int = 3
) -> StreamingQuery:
    """Maintain weekly complaint alerts in a table keyed by `ALERT_KEY`.

    An alert requires at least `min_complaints` negative reviews, making up at least half of that
    week's reviews. A late review counts toward its event-time week and can raise or clear an alert.
    """
    week_start = trunc("date", "week").alias("week_start")
    weekly_stats = (
        deduplicate_review_stream(_select_ratings(reviews).dropna(subset="date"))
        .groupBy("business_id", week_start)
        .agg(*aggregate_review_stats())
    )
    # Complaint counts never decrease, so a week below the minimum has no alert to clear.
    alert_updates = weekly_stats.filter(col("neg_cnt") >= min_complaints).select(
        *ALERT_KEY,
        "total_reviews",
        "neg_cnt",
        percent("neg_cnt", "total_reviews").alias("neg_pct"),
        (2 * col("neg_cnt") < col("total_reviews")).alias(DELETED_COLUMN),
    )
    return schedule.merge(alert_updates, alerts)


def stream_recent_feedback(
    reviews: DataFrame, lists: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain each business's latest positive and negative reviews, keyed by `FEEDBACK_KEY`.

    The target table is the only state needed: a review outside the top N can never enter it later.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        candidates = batch_df
        if lists.exists():
            existing = Keys.of(batch_df.select("business_id", "sentiment")).select(
                lists.read()
            )
            candidates = batch_df.unionByName(existing.drop("rank"))
        lists.merge(recent_reviews_by_sentiment(candidates.distinct()))

    return schedule.start(label_sentiment(_select_ratings(reviews)), upsert_batch)


def stream_owner_pages(
    business_changes: DataFrame,
    review_changes: DataFrame,
    pages: OwnerPages,
    schedule: Schedule,
) -> StreamingQuery:
    """Apply the business and review change feeds to existing owner pages and their selector.

    The feeds are unioned into one stream so that each table has a single writer.
    """
    feeds = {"listing": business_changes, "review": review_changes}
    listing_events, review_events = (
        feed.select(struct("*").alias(name)) for name, feed in feeds.items()
    )

    def apply_batch(batch_df: DataFrame) -> None:
        pages.apply_changes(
            *(batch_df.dropna(subset=name).select(f"{name}.*") for name in feeds)
        )

    return schedule.start(
        listing_events.unionByName(review_events, allowMissingColumns=True), apply_batch
    )
