"""Jobs that train and save models on earlier reviews and evaluate them on later ones.

Each job takes a new `model_dir`, predicts with the model reloaded from it, and saves the
predictions and metrics alongside the model. Returned reviews are never part of the training set.
"""

import logging
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from townvoice.functions.matrices import to_matrix
from townvoice.functions.ratings import SENTIMENTS, sentiment
from townvoice.functions.vectors import arrow_function
from townvoice.models.category import suggest_categories
from townvoice.models.learned_encoder import fit_text_map, learned_encoder
from townvoice.models.rating_effects import RatingEffects, distinct_rated_reviews
from townvoice.models.ridge import LinearMap
from townvoice.models.sentiment import fit_sentiment_model, predict_sentiment
from townvoice.models.stars import fit_star_model, predict_stars
from townvoice.operators.distribution import spread
from townvoice.operators.documents import distinct_reviews
from townvoice.operators.embedding import embedding_of
from townvoice.schemas import DOUBLE
from townvoice.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's saved `predictions` on held-out rows and their `quality` metrics."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _train_test_split(
    df: DataFrame, is_eligible: Column, before: date
) -> tuple[DataFrame, DataFrame]:
    is_train = (is_eligible & (col("date") < before)).eqNullSafe(True)
    return df.filter(is_train), df.filter(~is_train)


def _evaluate(
    predictions: DataFrame, model_dir: str, **metric_exprs: Column
) -> Evaluation:
    table = Table(predictions.sparkSession, f"{model_dir}/held_out")
    table.replace(predictions)
    saved_predictions = table.read()
    metrics_df = saved_predictions.agg(
        *[expr.alias(name) for name, expr in metric_exprs.items()]
    )
    Table(table.spark, f"{model_dir}/quality").replace(metrics_df)
    metrics = load_metrics(table.spark, model_dir)
    log.info("held-out quality of %s: %s", model_dir, metrics)
    return Evaluation(saved_predictions, metrics)


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Load the held-out metrics saved with a model at training time."""
    return Table(spark, f"{model_dir}/quality").read().first().asDict()


def _rating_error_metrics() -> dict[str, Column]:
    return {
        "rmse": sqrt(avg((col("predicted_stars") - col("stars")) ** 2)),
        "rmse_of_best_constant": stddev_pop("stars"),
    }


def _save_and_reload(model: LinearMap, df: DataFrame, model_dir: str) -> LinearMap:
    table = Table(df.sparkSession, f"{model_dir}/model")
    model.save(table)
    return LinearMap.load(table)


def train_sentiment_model(
    reviews: DataFrame, model_dir: str, before: date
) -> Evaluation:
    """Train a sentiment classifier on the text of rated reviews and report per-class recall."""
    label = when(isnotnull("stars"), sentiment()).alias("label")
    texts = distinct_reviews(reviews).select("review_id", label, "date", "text")
    train_df, test_df = _train_test_split(texts, isnotnull("label"), before)
    fit_sentiment_model(spread(train_df)).save(f"{model_dir}/model")
    predictions = predict_sentiment(
        spread(test_df), NaiveBayesModel.load(f"{model_dir}/model")
    )
    is_correct = (col("predicted") == col("label")).cast("double")
    recalls = {
        f"{s}_recall": avg(when(col("label") == s, is_correct)) for s in SENTIMENTS
    }
    return _evaluate(
        predictions.select("review_id", "label", "predicted"), model_dir, **recalls
    )


def train_star_model(
    reviews: DataFrame, vectors: DataFrame, model_dir: str, before: date
) -> Evaluation:
    """Train a model that predicts star ratings from review embeddings."""
    encoded = distinct_reviews(reviews).join(
        vectors.select("review_id", "embedding"), "review_id"
    )
    train_df, test_df = _train_test_split(encoded, isnotnull("stars"), before)
    model = _save_and_reload(fit_star_model(train_df), reviews, model_dir)
    predictions = predict_stars(test_df, model).select(
        "review_id", "stars", "predicted_stars"
    )
    return _evaluate(predictions, model_dir, **_rating_error_metrics())


def train_personal_model(
    reviews: DataFrame, model_dir: str, before: date
) -> Evaluation:
    """Train a model that predicts a user's rating of a business."""
    train_df, test_df = _train_test_split(
        distinct_rated_reviews(reviews), lit(True), before
    )
    RatingEffects.fit(train_df, passes=2, damping=3.0).save(f"{model_dir}/model")
    predictions = RatingEffects.load(
        reviews.sparkSession, f"{model_dir}/model"
    ).predict(test_df)
    columns = ["review_id", "user_id", "business_id", "stars", "predicted_stars"]
    return _evaluate(predictions.select(columns), model_dir, **_rating_error_metrics())


@arrow_function(DOUBLE)
def _rowwise_dot_product(learnt: pa.Array, stored: pa.Array) -> pa.Array:
    return pa.array((to_matrix(learnt) * to_matrix(stored)).sum(axis=1))


def train_text_encoder(
    reviews: DataFrame, vectors: DataFrame, model_dir: str, before: date
) -> Evaluation:
    """Fit a text encoder to the ``stored`` embeddings and report the mean dot product with them."""
    stored = vectors.select("review_id", col("embedding").alias("stored"))
    texts = distinct_reviews(reviews).join(stored, "review_id", "left")
    has_vector = isnotnull("stored")
    train_df, test_df = _train_test_split(texts, has_vector, before)
    text_map = fit_text_map(train_df.withColumnRenamed("stored", "embedding"))
    encoder = learned_encoder(_save_and_reload(text_map, reviews, model_dir))
    encoded = test_df.select("review_id", "stored", embedding_of("text", encoder))
    similarity = when(
        has_vector, _rowwise_dot_product("embedding", coalesce("stored", "embedding"))
    )
    return _evaluate(encoded, model_dir, mean_agreement=avg(similarity))


def train_category_model(
    businesses: DataFrame, vectors: DataFrame, model_dir: str
) -> Evaluation:
    """Predict each business's category with a model trained without it, and report accuracy."""
    is_correct = col("suggested").eqNullSafe(col("label")).cast("double")
    accuracy = avg(when(isnotnull("label"), is_correct))
    return _evaluate(
        suggest_categories(businesses, vectors), model_dir, accuracy=accuracy
    )
