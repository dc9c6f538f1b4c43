"""Star rating prediction from review embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from townvoice.functions.matrices import to_matrix
from townvoice.functions.ratings import MAX_STARS, MIDDLE_STARS, MIN_STARS
from townvoice.models.encoders import DIMENSION
from townvoice.models.ridge import LinearMap
from townvoice.schemas import DOUBLE


def _features_and_targets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        to_matrix(batch["embedding"]),
        batch["stars"].to_numpy()[:, None] - MIDDLE_STARS,
    )


def fit_star_model(training_df: DataFrame, dimension: int = DIMENSION) -> LinearMap:
    """Fit a ridge regression from ``embedding`` to ``stars``, centred on the scale's midpoint."""
    return LinearMap.fit(
        training_df.select("embedding", "stars"),
        _features_and_targets,
        dimension,
        targets=1,
    )


def predict_stars(vectors: DataFrame, model: LinearMap) -> DataFrame:
    """Add ``predicted_stars``, clipped to the rating scale."""

    @arrow_udf(DOUBLE)
    def predict(embeddings: pa.Array) -> pa.Array:
        stars = MIDDLE_STARS + model(to_matrix(embeddings))[:, 0]
        return pa.array(stars.clip(MIN_STARS, MAX_STARS))

    return vectors.withColumn("predicted_stars", predict("embedding"))
