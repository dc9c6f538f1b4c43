"""Review and competitor analytics plans for business owners."""

from pyspark.sql import DataFrame, SparkSession

from townvoice.models.rating_effects import adjusted_ratings
from townvoice.operators import competitors, insights
from townvoice.plans.inputs import PlanInputs


def owner_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's six most relevant reviews for each predefined question."""
    inputs = PlanInputs(spark, data_dir)
    return insights.owner_briefings(
        inputs["standing_questions"],
        inputs["review_vectors"],
        inputs["reviews"],
        inputs["businesses"],
    )


def business_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each business's review topics by negative review count."""
    inputs = PlanInputs(spark, data_dir)
    return insights.business_pain_points(
        inputs["standing_questions"], inputs["review_vectors"], inputs["reviews"]
    )


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most representative reviews per business and sentiment."""
    inputs = PlanInputs(spark, data_dir)
    return insights.representative_reviews(inputs["reviews"], inputs["review_vectors"])


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten terms by lift in negative versus positive reviews."""
    inputs = PlanInputs(spark, data_dir)
    return insights.complaint_terms(inputs["reviews"], inputs["businesses"])


def fair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for reviewer bias."""
    return adjusted_ratings(PlanInputs(spark, data_dir)["reviews"])


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the five most similar businesses in the same city."""
    inputs = PlanInputs(spark, data_dir)
    return competitors.similar_businesses(
        inputs["businesses"], inputs["business_vectors"]
    )


def competitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each city's businesses into groups of close competitors."""
    inputs = PlanInputs(spark, data_dir)
    return competitors.competitor_groups(
        inputs["businesses"], inputs["business_vectors"]
    )


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the open, same-category competitors within 2 km of each open business."""
    return competitors.nearby_competitors(PlanInputs(spark, data_dir)["businesses"])
