"""Split documents into overlapping chunks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    concat_ws,
    greatest,
    lit,
    posexplode,
    substring,
    when,
)

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200


def chunk_count(
    length: Column, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Return the number of chunks needed to cover a text of this length, or 0 if it is empty."""
    if not 0 <= overlap < size:
        raise ValueError(
            f"overlap must be at least 0 and below the size {size}, not {overlap}"
        )
    extra_chunks = greatest(ceil((length - size) / (size - overlap)), lit(0))
    return when(length > 0, extra_chunks + 1).otherwise(0).cast("int")


def chunk_documents(
    documents: DataFrame,
    text_column: str = "document_text",
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Replace `text_column` with one row per chunk: a 0-based ``chunk_number`` and ``chunk_text``.

    Chunks are up to `size` code points long, and consecutive chunks share `overlap` code points.
    """
    windows = array_repeat(lit(True), chunk_count(F.length(text_column), size, overlap))
    exploded = documents.select(
        "*", posexplode(windows).alias("chunk_number", "_window")
    )
    start = col("chunk_number") * (size - overlap) + 1
    return exploded.withColumn("chunk_text", substring(text_column, start, size)).drop(
        text_column, "_window"
    )


def _chunk_table(
    documents: DataFrame, metadata_columns: Sequence[str], size: int, overlap: int
) -> DataFrame:
    return chunk_documents(documents, size=size, overlap=overlap).select(
        concat_ws("_", "document_id", "chunk_number").alias("chunk_id"),
        "document_id",
        "chunk_number",
        "business_name",
        "city",
        "state",
        *metadata_columns,
        "chunk_text",
        "document_type",
    )


def business_chunks(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split gold business documents into chunks, each with its business metadata."""
    return _chunk_table(
        documents, ("primary_category", "business_rating"), size, overlap
    )


def review_chunks(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split gold review documents into chunks, each with its review metadata."""
    return _chunk_table(documents, ("stars", "sentiment"), size, overlap)
