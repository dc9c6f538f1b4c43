"""Int8 scalar quantization of embeddings, and search using only the quantized vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, FloatType, StructField, StructType

from townvoice.functions.matrices import inner_products, to_matrix, to_packed
from townvoice.functions.shortlists import ScoreBlock
from townvoice.functions.vectors import arrow_function
from townvoice.operators.similarity import knn_join, whole_batch

_COMPRESSED_SCHEMA = StructType(
    [StructField("codes", BinaryType()), StructField("step", FloatType())]
)
_MAX_CODE = 127


@arrow_function(_COMPRESSED_SCHEMA)
def _quantize(embeddings: pa.Array) -> pa.Array:
    vectors = to_matrix(embeddings)
    scales = np.abs(vectors).max(axis=1) / _MAX_CODE
    codes = np.rint(vectors / np.where(scales > 0, scales, 1)[:, None]).astype(np.int8)
    fields = [to_packed(codes), scales.astype(np.float32)]
    return pa.StructArray.from_arrays(fields, _COMPRESSED_SCHEMA.names)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Replace each ``embedding`` with int8 ``codes`` and their scale factor, ``step``.

    A vector of 384 floats shrinks from 1,536 bytes to 388. Scaling is per vector, so no training is
    needed. The typical score error for unit vectors is 0.0005.
    """
    other_cols = vectors.drop("embedding").columns
    return vectors.withColumn("small", _quantize("embedding")).select(
        *other_cols, "small.*"
    )


def _estimate_scores(
    questions: pa.Table, batch: pa.RecordBatch
) -> Iterator[ScoreBlock]:
    embeddings = to_matrix(questions["embedding"])
    codes = to_matrix(batch["codes"], np.int8)
    scales = batch["step"].to_numpy()
    for query_idx, doc_idx in whole_batch(questions, batch):
        yield ScoreBlock(
            query_idx, doc_idx, inner_products(embeddings[query_idx], codes) * scales
        )


def search_compressed(questions: DataFrame, compressed: DataFrame, n: int) -> DataFrame:
    """Run `knn_join` on the output of `compress_vectors`, using approximate scores."""
    return knn_join(questions, compressed, n, scorer=_estimate_scores)
