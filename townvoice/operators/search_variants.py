"""Variants of the standard search that format or select hits differently."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import IntegerType, StructField, StructType

from townvoice.functions.matrices import inner_products, to_matrix
from townvoice.functions.text import excerpt
from townvoice.models.encoders import Encoder
from townvoice.operators.chunking import chunk_documents
from townvoice.operators.corpora import ENCODED_SCORE_DECIMALS, Corpora, Corpus
from townvoice.operators.distribution import spread
from townvoice.operators.documents import rating_of
from townvoice.operators.embedding import embedding_of, require_encoder
from townvoice.operators.ranking import collect_ranked_list
from townvoice.operators.search import OverfetchFactors, semantic_search
from townvoice.operators.similarity import (
    SCORE_FIELD,
    InnerProductScorer,
    get_nullable_fields,
    knn_join,
)
from townvoice.schemas import DOUBLE


def format_hits(hits: DataFrame, *extra_columns: str) -> DataFrame:
    """Format hits for display, with a single-line document excerpt and any `extra_columns`."""
    return hits.select(
        "query_id",
        "rank",
        "score",
        "backfilled",
        "document_id",
        "document_type",
        "business_name",
        *extra_columns,
        excerpt("document_text", 200, newline=" | ").alias("excerpt"),
    )


def summarize_hits(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the hit count, hit ids and top score per request, including requests with no hits."""
    return (
        requests.select("query_id")
        .join(hits, "query_id", "left")
        .groupBy("query_id")
        .agg(
            count("document_id").cast("int").alias("hit_count"),
            collect_ranked_list("document_id").alias("source_ids"),
            F.max("score").alias("top_score"),
        )
    )


def _fill_missing_ratings(corpus: Corpus | None) -> Corpus | None:
    def describe_with_default_rating(rows: DataFrame) -> DataFrame:
        documents = corpus.describe(rows)
        return documents.withColumn("rating", zeroifnull(rating_of(documents)))

    return corpus and replace(corpus, describe=describe_with_default_rating)


def compact_search(requests: DataFrame, corpora: Corpora) -> DataFrame:
    """Run an exploratory search with three hits by default and only city and rating filters.

    Both corpora use an over-fetch factor of 5, and a missing rating is treated as 0.
    """
    rated_corpora = Corpora(
        *map(_fill_missing_ratings, (corpora.businesses, corpora.reviews)),
        corpora.encoder,
    )
    unscoped_requests = requests.drop("sentiment", "business_id")
    return semantic_search(
        unscoped_requests, rated_corpora, top_k=3, overfetch=OverfetchFactors(5, 5)
    ).select(
        "query_id",
        "rank",
        "score",
        "document_id",
        col("document_type").alias("type"),
        col("business_name").alias("name"),
        "city",
        "rating",
        excerpt("document_text", 180).alias("excerpt"),
    )


def embed_passages(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Chunk documents into passage store rows, each with a packed ``embedding``."""
    passages = chunk_documents(spread(documents.select("document_id", "document_text")))
    embedding = embedding_of("chunk_text", encoder, packed=True)
    return passages.select("document_id", "chunk_number", "chunk_text", embedding)


def chunk_search(
    requests: DataFrame, passages: DataFrame, encoder: Encoder, n: int = 5
) -> DataFrame:
    """Return each question's top `n` documents by best stored passage, along with that passage.

    Scoring passages finds matches in long reviews that a whole-document embedding would dilute.
    """
    require_encoder(passages, encoder)
    questions = requests.select("query_id", embedding_of("question", encoder))
    top_passages = knn_join(
        questions,
        passages,
        n,
        scorer=InnerProductScorer(ENCODED_SCORE_DECIMALS),
        part="chunk_number",
        carry=["chunk_text"],
    )
    return top_passages.select(
        "query_id", "rank", "document_id", "chunk_number", "score", "chunk_text"
    )


def select_diverse_evidence(
    questions: DataFrame,
    vectors: DataFrame,
    num_results: int = 5,
    num_candidates: int = 50,
    penalty: float = 0.5,
) -> DataFrame:
    """Select vectors that are relevant to each question but dissimilar to each other.

    Applies maximal marginal relevance (Carbonell and Goldstein, 1998) to the `num_candidates`
    nearest vectors. Each step selects the one with the highest ``gain``: its score minus `penalty`
    times its maximum similarity to any vector already selected.
    """
    id_column = vectors.columns[0]
    query_id_field, id_field = get_nullable_fields(
        questions, "query_id"
    ) + get_nullable_fields(vectors, id_column)
    schema = StructType(
        [
            query_id_field,
            StructField("pick", IntegerType()),
            id_field,
            SCORE_FIELD,
            StructField("gain", DOUBLE),
        ]
    )

    def select_by_mmr(group: pa.Table) -> pa.Table:
        group = group.sort_by(id_column)
        scores = group["score"].to_numpy()
        embeddings = to_matrix(group["embedding"])
        similarity = inner_products(embeddings, embeddings)
        selected_indices = []
        selected_gains = []
        gains = scores
        for _ in range(min(num_results, len(scores))):
            selected_indices.append(gains.argmax())
            selected_gains.append(gains.max())
            gains = scores - penalty * similarity[selected_indices].max(axis=0)
            gains[selected_indices] = -np.inf
        result = group.select(["query_id", id_column, "score"]).take(selected_indices)
        ranks = pa.array(range(1, len(selected_indices) + 1), pa.int32())
        return result.add_column(1, "pick", ranks).append_column(
            "gain", pa.array(selected_gains)
        )

    candidates = knn_join(questions, vectors, num_candidates, carry=["embedding"])
    return candidates.groupBy("query_id").applyInArrow(select_by_mmr, schema)
