"""Review sentiment classification with multinomial naive Bayes."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from townvoice.functions.ratings import SENTIMENTS
from townvoice.functions.text import words

WORD_FEATURES = 1 << 15


def _with_features(texts: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=num_features
    )
    return hashing_tf.transform(texts.withColumn("_words", words("text")))


def fit_sentiment_model(training_df: DataFrame) -> NaiveBayesModel:
    """Train a classifier that predicts the sentiment ``label`` from ``text``.

    Class weights are balanced; otherwise the rare neutral class would never be predicted. Each
    class also gets one empty example, so the model includes it even if no review has that label.
    """
    counts = dict(training_df.groupBy("label").count().collect())
    class_weights = [
        sum(counts.values()) / len(SENTIMENTS) / counts.get(s, 1) for s in SENTIMENTS
    ]
    label_index = (array_position(lit(list(SENTIMENTS)), col("label")) - 1).cast("int")
    examples = training_df.select(
        label_index.alias("label"),
        "text",
        get(lit(class_weights), label_index).alias("weight"),
    )
    placeholders = training_df.sparkSession.range(0, len(SENTIMENTS), 1, 1).selectExpr(
        "id", "''", "1D"
    )
    return NaiveBayes(weightCol="weight").fit(
        _with_features(examples.union(placeholders), WORD_FEATURES)
    )


def predict_sentiment(texts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add ``predicted``, the most likely sentiment of each ``text``."""
    scored = model.transform(_with_features(texts, model.numFeatures))
    predicted = get(lit(list(SENTIMENTS)), col("prediction").cast("int"))
    return scored.select(*texts.columns, predicted.alias("predicted"))
