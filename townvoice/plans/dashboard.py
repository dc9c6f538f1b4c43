"""Plans that compute the owner dashboard for all businesses, plus higher-level KPI rollups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from townvoice.operators import directory, feedback, kpis
from townvoice.operators.documents import label_sentiment, listing_headers, review_text
from townvoice.plans.inputs import PlanInputs

_REVIEW_COLUMNS = ("stars", "sentiment", "review_date", "document_text")
_OPINION_COLUMNS = (
    "position",
    "sentiment",
    "rank",
    "review_id",
    "stars",
    "review_date",
    "document_text",
)


def top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 300 most reviewed businesses, shown in the selector by default."""
    return directory.top_businesses(PlanInputs(spark, data_dir)["businesses"])


def business_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 300 most reviewed businesses matching each selector search term."""
    inputs = PlanInputs(spark, data_dir)
    return directory.search_businesses(inputs["businesses"], inputs["lookup_terms"])


def business_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all businesses matching each term, so owners can tell when results are truncated."""
    inputs = PlanInputs(spark, data_dir)
    return directory.count_matches(inputs["businesses"], inputs["lookup_terms"])


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each business ID with reviews, including IDs with no listing."""
    return kpis.business_kpis(PlanInputs(spark, data_dir)["reviews"])


def business_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and KPIs for each business."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.business_dashboard(inputs["businesses"], inputs["reviews"])


def selected_business_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard for each owner's selected business, matched by ID or name."""
    inputs = PlanInputs(spark, data_dir)
    return directory.selected_business_dashboard(
        inputs["owner_prompts"], inputs["businesses"], inputs["reviews"]
    )


def _select_reviews_per_business(
    inputs: PlanInputs, select_reviews: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Select reviews before joining listings and building text, so few rows remain per business."""
    selected_df = select_reviews(label_sentiment(inputs["reviews"]), "business_id")
    return review_text(
        selected_df.join(listing_headers(inputs["businesses"]), "business_id", "left")
    )


def _select_reviews_per_chain(
    inputs: PlanInputs, select_reviews: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Select each chain's latest reviews, which are a subset of its locations' latest reviews."""
    return select_reviews(
        _select_reviews_per_business(inputs, select_reviews), "business_name"
    )


def recent_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's six latest positive reviews, then its six latest negative reviews."""
    selected_df = _select_reviews_per_business(
        PlanInputs(spark, data_dir), feedback.recent_praise_and_complaints
    )
    return selected_df.select("business_id", *_OPINION_COLUMNS)


def chain_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest positive and negative reviews per business name across all locations."""
    selected_df = _select_reviews_per_chain(
        PlanInputs(spark, data_dir), feedback.recent_praise_and_complaints
    )
    return selected_df.select("business_name", *_OPINION_COLUMNS)


def feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest reviews per business."""
    selected_df = _select_reviews_per_business(
        PlanInputs(spark, data_dir), feedback.feedback_log
    )
    return selected_df.select("business_id", "rank", "review_id", *_REVIEW_COLUMNS)


def chain_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest reviews per business name across all locations."""
    selected_df = _select_reviews_per_chain(
        PlanInputs(spark, data_dir), feedback.feedback_log
    )
    return selected_df.select("business_name", "rank", "review_id", *_REVIEW_COLUMNS)


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest reviews per business."""
    selected_df = _select_reviews_per_business(
        PlanInputs(spark, data_dir), feedback.latest_reviews
    )
    return selected_df.select("business_id", "rank", *_REVIEW_COLUMNS)


def chain_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest reviews per business name, each with its location's business ID."""
    selected_df = _select_reviews_per_chain(
        PlanInputs(spark, data_dir), feedback.latest_reviews
    )
    return selected_df.select("business_name", "rank", "business_id", *_REVIEW_COLUMNS)


def chain_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per business name across all locations."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.business_kpis_by_name(inputs["reviews"], inputs["businesses"])


def chain_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct reviewers per business name."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.customer_reach(inputs["reviews"], inputs["businesses"])


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each listed business category."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.category_kpis(inputs["businesses"], inputs["reviews"])


def market_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by city, by state and for the whole directory."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.market_sentiment_rollup(inputs["reviews"], inputs["businesses"])


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ratings and sentiment counts per business."""
    return kpis.monthly_sentiment_trend(PlanInputs(spark, data_dir)["reviews"])


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each business against peers in the same category and city."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.peer_benchmark(inputs["businesses"], inputs["reviews"])


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the directory's row counts and the review coverage of its businesses."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.review_coverage(inputs["businesses"], inputs["reviews"])


def listing_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's stored rating and review count with values computed from reviews."""
    inputs = PlanInputs(spark, data_dir)
    return kpis.listing_rating_drift(inputs["businesses"], inputs["reviews"])
