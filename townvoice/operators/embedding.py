"""Embed gold documents and questions as unit vectors."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, raise_error, size, when
from pyspark.sql.types import BinaryType, DataType

from townvoice.functions.matrices import to_lists, to_packed, normalize_rows
from townvoice.functions.text import format_utc
from townvoice.functions.vectors import (
    STORED_VECTOR_SCHEMA,
    norm,
    stored_forms,
    to_stored_forms,
    unit_vector,
    unpack,
)
from townvoice.models.encoders import Encoder
from townvoice.operators.distribution import spread, task_slots
from townvoice.operators.slicing import slice_corpus
from townvoice.schemas import BYTE_CODES, VECTOR


def _encode_column(
    text_col: str,
    encoder: Encoder,
    return_type: DataType,
    to_arrow: Callable[[np.ndarray], pa.Array],
) -> Column:
    @arrow_udf(return_type)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        batch_size = encoder.batch_size
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            vectors = np.vstack(
                [
                    encode(texts[i : i + batch_size])
                    for i in range(0, len(texts), batch_size)
                ]
            )
            if vectors.shape != (len(texts), encoder.dimension):
                raise ValueError(
                    f"{encoder.name} gave {vectors.shape} for {len(texts)} texts"
                )
            yield to_arrow(normalize_rows(vectors).astype(np.float32))

    return encode_texts(text_col)


def embedding_of(text_col: str, encoder: Encoder, packed: bool = False) -> Column:
    """Return an ``embedding`` column that encodes each full text as a float32 unit or zero vector.

    Nulls are treated as empty strings. The encoder name is persisted in the column metadata to
    prevent searching a vector store with embeddings from a different encoder.
    """
    output_format = (BinaryType(), to_packed) if packed else (VECTOR, to_lists)
    return _encode_column(text_col, encoder, *output_format).alias(
        "embedding", metadata={"encoder": encoder.name}
    )


def require_encoder(store: DataFrame, encoder: Encoder) -> None:
    """Raise ValueError if the vector store's metadata names a different encoder."""
    stored_encoder = store.schema["embedding"].metadata.get("encoder", encoder.name)
    if stored_encoder != encoder.name:
        raise ValueError(
            f"the store was built with encoder {stored_encoder}, not {encoder.name}"
        )


def embed_documents(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode ``document_text`` and add its ``embedding`` and byte codes in storage format."""
    stored_vector = _encode_column(
        "document_text", encoder, STORED_VECTOR_SCHEMA, to_stored_forms
    )
    embedding = col("forms.embedding").alias(
        "embedding", metadata={"encoder": encoder.name}
    )
    encoded = documents.withColumn("forms", stored_vector)
    return encoded.select(*documents.columns, embedding, f"forms.{BYTE_CODES}")


def with_stored_forms(vectors: DataFrame) -> DataFrame:
    """Convert vectors to storage format by packing ``embedding`` and adding its byte codes."""
    other_columns = vectors.drop(*STORED_VECTOR_SCHEMA.names).columns
    return vectors.withColumn("forms", stored_forms("embedding")).select(
        *other_columns, "forms.*"
    )


def with_arrays(vectors: DataFrame) -> DataFrame:
    """Unpack ``embedding`` into a float array if it is stored as binary."""
    is_packed = vectors.schema["embedding"].dataType == BinaryType()
    return (
        vectors.withColumn("embedding", unpack("embedding")) if is_packed else vectors
    )


def embed_questions(questions: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode ``question`` into ``embedding``, replacing any existing embedding."""
    return questions.drop("embedding").select("*", embedding_of("question", encoder))


def vector_metadata(documents: DataFrame) -> DataFrame:
    """Convert gold date and timestamp columns to strings for the vector store."""
    string_columns = {
        "review_date": col("review_date").cast("string"),
        "last_updated": format_utc("last_updated"),
    }
    return documents.withColumns(
        {k: v for k, v in string_columns.items() if k in documents.columns}
    )


def build_vector_table(
    documents: DataFrame, encoder: Encoder, max_records: int = 0
) -> DataFrame:
    """Build a vector table. A positive `max_records` limits the row count for a trial build.

    Existing range partitioning by document id is preserved, and vectors are never shuffled.
    """
    if max_records:
        # Repartition because a small input gets few tasks, regardless of the encoding cost per row.
        num_partitions = task_slots(documents.sparkSession)
        partitioned = slice_corpus(documents, max_records).repartitionByRange(
            num_partitions, "position"
        )
    else:
        partitioned = spread(documents, "document_id")
    return embed_documents(
        vector_metadata(partitioned.sortWithinPartitions("document_id")), encoder
    )


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Normalize each ``embedding`` to unit length and store its original length in ``norm``."""
    return vectors.withColumns(
        {"norm": norm("embedding"), "embedding": unit_vector("embedding")}
    )


def merge_vector_tables(*tables: DataFrame) -> DataFrame:
    """All rows of separately built vector tables. Reading fails if any two differ in dimension."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    merged = reduce(union, map(with_arrays, tables))
    first_row = merged.select(size("embedding")).first()
    if first_row is None:
        return merged
    dimension_error = raise_error(
        f"vectors differ in dimension: not all have {first_row[0]} values"
    )
    validated = when(size("embedding") == first_row[0], col("embedding")).otherwise(
        dimension_error
    )
    return merged.withColumn("embedding", validated)
