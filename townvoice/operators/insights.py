"""Extract topics, representative reviews and complaint terms from business reviews."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    min_by,
    row_number,
    struct,
    when,
)

from townvoice.functions.listings import primary_category
from townvoice.functions.matrices import to_matrix
from townvoice.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE, percent, sentiment
from townvoice.functions.vectors import arrow_function, is_zero_vector, pack
from townvoice.operators.distribution import Salting, lookup_join, spread, task_count
from townvoice.operators.documents import distinct_reviews
from townvoice.operators.kpis import (
    sum_review_stats,
    business_review_stats,
    aggregate_review_stats,
)
from townvoice.operators.ranking import top_n
from townvoice.operators.similarity import find_nearest_question, score_vectors
from townvoice.operators.sums import sum_vectors
from townvoice.operators.word_counts import ALL_WORDS, count_words
from townvoice.schemas import DOUBLE
from townvoice.sources.workspace import cached, materialize


def _reviews_with_business(reviews: DataFrame) -> DataFrame:
    valid_reviews = distinct_reviews(reviews.dropna(subset="business_id"))
    return valid_reviews.select(
        "review_id", "business_id", "stars", sentiment().alias("sentiment")
    )


def _as_questions(topics: DataFrame) -> DataFrame:
    return topics.select(col("topic_id").alias("query_id"), "embedding")


def owner_briefings(
    topics: DataFrame,
    vectors: DataFrame,
    reviews: DataFrame,
    businesses: DataFrame,
    n: int = 6,
) -> DataFrame:
    """Return the `n` reviews most similar to each topic for every business in `businesses`."""
    scored = score_vectors(
        _as_questions(topics), vectors.select("review_id", "embedding")
    )
    candidates = (
        scored.join(_reviews_with_business(reviews), "review_id")
        .select("business_id", "review_id", "sentiment", inline("scores"))
        .withColumnRenamed("query_id", "topic_id")
    )
    top_reviews = top_n(
        candidates, ["business_id", "topic_id"], [desc("score"), "review_id"], n
    )
    return top_reviews.join(businesses.select("business_id"), "business_id").select(
        "business_id", "topic_id", "rank", "review_id", "score", "sentiment"
    )


def review_topics(
    topics: DataFrame, vectors: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Assign each review the ``topic_id`` and ``score`` of its nearest topic.

    Reviews with a zero vector or a null business id are excluded.
    """
    nonzero_vectors = vectors.filter(~is_zero_vector()).select("review_id", "embedding")
    nearest_topics = find_nearest_question(_as_questions(topics), nonzero_vectors)
    assignments = nearest_topics.withColumnRenamed("query_id", "topic_id")
    return assignments.join(_reviews_with_business(reviews), "review_id")


def business_pain_points(
    topics: DataFrame, vectors: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate reviews by business and topic. ``pain_rank`` 1 has the most negative reviews."""
    rank_window = Window.partitionBy("business_id").orderBy(desc("neg_cnt"), "topic_id")
    return (
        review_topics(topics, vectors, reviews)
        .groupBy("business_id", "topic_id")
        .agg(*aggregate_review_stats())
        .join(topics.select("topic_id", "topic"), "topic_id")
        .select(
            "business_id",
            "topic_id",
            "topic",
            "total_reviews",
            "pos_cnt",
            "neg_cnt",
            percent("neg_cnt", "total_reviews").alias("neg_pct"),
            row_number().over(rank_window).alias("pain_rank"),
        )
    )


def summary_evidence(
    topics: DataFrame,
    vectors: DataFrame,
    reviews: DataFrame,
    topics_per_sentiment: int = 4,
) -> DataFrame:
    """Select and rank the supporting reviews for each business summary, positive reviews first.

    Takes the most frequent topics in positive and in negative reviews, and selects the most similar
    review for each. ``is_weakness`` is true if the topic has at least as many negative reviews as
    positive ones.
    """
    non_neutral_reviews = review_topics(topics, vectors, reviews).filter(
        col("sentiment") != NEUTRAL
    )
    topic_stats = non_neutral_reviews.groupBy(
        "business_id", "sentiment", "topic_id"
    ).agg(
        count("*").alias("mentions"),
        min_by("review_id", struct(-col("score"), "review_id")).alias("review_id"),
    )
    signed_mentions = when(col("sentiment") == POSITIVE, 1).otherwise(-1) * col(
        "mentions"
    )
    net_sentiment = F.sum(signed_mentions).over(
        Window.partitionBy("business_id", "topic_id")
    )
    flagged_topics = topic_stats.repartition("business_id").withColumn(
        "is_weakness", net_sentiment <= 0
    )
    sort_order = [desc("mentions"), "topic_id"]
    top_topics = top_n(
        flagged_topics, ["business_id", "sentiment"], sort_order, topics_per_sentiment
    )
    display_window = Window.partitionBy("business_id").orderBy(
        col("sentiment") != POSITIVE, "rank"
    )
    return (
        top_topics.withColumn("rank", row_number().over(display_window))
        .join(topics, "topic_id")
        .select("business_id", "rank", "review_id", "sentiment", "topic", "is_weakness")
    )


@arrow_function(DOUBLE)
def _dot_with_totals(vectors: pa.Array, totals: pa.Array) -> pa.Array:
    return pa.array((to_matrix(vectors) * to_matrix(totals, np.float64)).sum(axis=1))


def representative_reviews(
    reviews: DataFrame, vectors: DataFrame, n: int = 3
) -> DataFrame:
    """Return the `n` reviews closest to the centroid of each business and sentiment group."""
    group_keys = ["business_id", "sentiment"]
    salting = Salting.measure(_reviews_with_business(reviews), group_keys, "review_id")
    packed_vectors = vectors.select("review_id", pack("embedding").alias("embedding"))
    review_vectors = (
        _reviews_with_business(reviews).drop("stars").join(packed_vectors, "review_id")
    )
    # The aggregation and the scoring reuse a single shuffle, in which only hot keys are salted.
    with cached(salting.place(review_vectors, task_count(vectors))) as salted:
        scored = salting.join(salted, sum_vectors(salted, group_keys)).select(
            *group_keys,
            "review_id",
            col("size").alias("group_size"),
            (_dot_with_totals("embedding", "total") / col("size")).alias("closeness"),
        )
        top_reviews = top_n(scored, group_keys, [desc("closeness"), "review_id"], n)
        return materialize(
            top_reviews.select(
                *group_keys, "rank", "review_id", "group_size", "closeness"
            )
        )


def complaint_terms(
    reviews: DataFrame, businesses: DataFrame, n: int = 10, min_complaints: int = 5
) -> DataFrame:
    """Return the `n` words per category with the highest ``lift`` in negative reviews.

    Lift is the smoothed fraction of negative reviews that contain a word, divided by the smoothed
    fraction of positive reviews that contain it.
    """
    categories = businesses.select("business_id", primary_category())
    categories = categories.filter(col("primary_category") != "")
    review_texts = distinct_reviews(
        reviews.filter(sentiment() != NEUTRAL), "business_id", "stars", "text"
    )
    categorized = lookup_join(
        review_texts, categories, ["business_id"], "review_id", "inner"
    )
    labelled = categorized.withColumn("complains", sentiment() == NEGATIVE)
    word_counts = (
        count_words(spread(labelled), ["primary_category", "complains"])
        .filter(col("word") != ALL_WORDS)
        .groupBy("primary_category", "word")
        .agg(
            F.sum(when(col("complains"), col("texts")).otherwise(0)).alias(
                "neg_reviews"
            ),
            F.sum(when(col("complains"), 0).otherwise(col("texts"))).alias(
                "pos_reviews"
            ),
        )
    )
    category_totals = (
        business_review_stats(distinct_reviews(reviews, "business_id", "stars"))
        .join(categories, "business_id")
        .groupBy("primary_category")
        .agg(*sum_review_stats())
    )
    lift = ((col("neg_reviews") + 1.0) * (col("pos_cnt") + 2)) / (
        (col("pos_reviews") + 1.0) * (col("neg_cnt") + 2)
    )
    frequent_terms = word_counts.filter(col("neg_reviews") >= min_complaints).join(
        category_totals, "primary_category"
    )
    scored_terms = frequent_terms.withColumn("lift", lift)
    top_terms = top_n(scored_terms, ["primary_category"], [desc("lift"), "word"], n)
    return top_terms.select(
        "primary_category", "rank", "word", "neg_reviews", "pos_reviews", "lift"
    )
