"""Nearest-centroid prediction of a business's primary category from its embedding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from townvoice.functions.listings import primary_category
from townvoice.functions.matrices import inner_products, to_matrix
from townvoice.functions.shortlists import EXCLUDED, ScoreBlock
from townvoice.functions.text import null_if_empty
from townvoice.operators.similarity import (
    FilterConditions,
    find_nearest_question,
    whole_batch,
)
from townvoice.operators.sums import sum_vectors


def _leave_one_out_scores(
    categories: pa.Table, batch: pa.RecordBatch
) -> Iterator[ScoreBlock]:
    """Project each vector onto each category's vector sum, excluding the vector itself."""
    totals = to_matrix(categories["total"], np.float64)
    vectors = to_matrix(batch["embedding"])
    vector_sq_norms = (vectors**2).sum(axis=1)
    sizes = categories["size"].to_numpy()
    membership_mask = FilterConditions(equal=("label",)).mask(categories, batch)
    for category_rows, rows in whole_batch(categories, batch):
        is_member = membership_mask(category_rows, rows)
        products = inner_products(totals[category_rows], vectors)
        sq_norms = (totals[category_rows] ** 2).sum(axis=1)[:, None] - is_member * (
            2 * products - vector_sq_norms
        )
        scores = (products - is_member * vector_sq_norms) / np.sqrt(
            np.maximum(sq_norms, 1e-9)
        )
        yield ScoreBlock(
            category_rows,
            rows,
            np.where(sizes[category_rows, None] > is_member, scores, EXCLUDED),
        )


def suggest_categories(businesses: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the current ``label`` and ``suggested`` category of each business with an embedding.

    The model picks the category whose centroid has the highest cosine similarity. Removing a
    business from its category's centroid takes one subtraction, so every prediction is
    leave-one-out and free of label leakage, at the cost of training a single model.
    """
    labels = businesses.select(
        "business_id", null_if_empty(primary_category()).alias("label")
    )
    samples = labels.join(vectors.select("business_id", "embedding"), "business_id")
    category_sums = sum_vectors(samples.dropna(subset="label"), ["label"])
    categories = category_sums.select(col("label").alias("query_id"), "*")
    predictions = find_nearest_question(categories, samples, _leave_one_out_scores)
    return samples.join(predictions, "business_id", "left").select(
        "business_id", "label", col("query_id").alias("suggested")
    )
