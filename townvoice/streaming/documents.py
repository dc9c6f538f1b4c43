"""Streaming jobs that update the review, document and vector tables."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from townvoice.functions.listings import document_id
from townvoice.jobs.business_index import update_business_index
from townvoice.jobs.changes import merge_changes
from townvoice.models.encoders import Encoder
from townvoice.operators.documents import distinct_reviews, review_documents
from townvoice.operators.embedding import build_vector_table, require_encoder
from townvoice.schemas import REVIEW
from townvoice.sources.tables import Table
from townvoice.streaming.arrivals import Schedule


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["review_id"]), batch["review_id"]))


def deduplicate_review_stream(reviews: DataFrame) -> DataFrame:
    """Keep the first record per review ID, with no watermark as duplicates can arrive at any time.

    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before the
    shuffle. Otherwise, a heavily duplicated review would skew the task that handles its ID.
    """
    return reviews.mapInArrow(
        _deduplicate_arrow_batches, reviews.schema
    ).dropDuplicates(["review_id"])


def _filter_new_reviews(table: Table, reviews: DataFrame) -> DataFrame:
    """Return distinct reviews with no document or tombstone in `table`, the only state needed."""
    return table.unknown(distinct_reviews(reviews).select("*", document_id(REVIEW)))


def stream_review_documents(
    reviews: DataFrame,
    businesses: DataFrame,
    gold_table: Table,
    schedule: Schedule,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Append incoming reviews to the gold review table, skipping existing and deleted ones."""

    def build_documents(batch_df: DataFrame) -> DataFrame:
        return review_documents(
            _filter_new_reviews(gold_table, batch_df), businesses, as_of
        )

    return schedule.append(reviews, build_documents, gold_table)


def stream_review_vectors(
    reviews: DataFrame,
    businesses: DataFrame,
    vector_store: Table,
    encoder: Encoder,
    schedule: Schedule,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Embed unseen reviews and append them to the vector store so they are searchable at once."""
    if vector_store.exists():
        require_encoder(vector_store.read(), encoder)

    def embed_batch(batch_df: DataFrame) -> DataFrame:
        documents = review_documents(
            _filter_new_reviews(vector_store, batch_df), businesses, as_of
        )
        return build_vector_table(documents, encoder)

    return schedule.append(
        reviews, embed_batch, vector_store, afterwards=update_business_index
    )


def stream_review_changes(
    changes: DataFrame, reviews: Table, schedule: Schedule
) -> StreamingQuery:
    """Apply updates and deletes, which may arrive out of order, to a table keyed by review ID."""
    merge_batch = partial(merge_changes, reviews, id_column="review_id")
    return schedule.start(changes, merge_batch)
