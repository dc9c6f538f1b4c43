"""Exact search plans for the search requests in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from townvoice.jobs import search as store_search
from townvoice.jobs.vectors import import_vectors, open_stores
from townvoice.models.encoders import word_encoder
from townvoice.operators import filtered_search, keywords, search, search_variants
from townvoice.operators.audit import per_corpus
from townvoice.operators.corpora import Corpora
from townvoice.operators.embedding import with_stored_forms
from townvoice.operators.filters import (
    count_matching_documents,
    count_matching_documents_per_filter,
    prepare_requests,
)
from townvoice.operators.pruning import pruned_knn_join
from townvoice.operators.similarity import knn_join
from townvoice.plans.inputs import PlanInputs
from townvoice.schemas import BUSINESS, CORPORA, REVIEW
from townvoice.sources.stores import DOCUMENT_LAYOUT, get_vector_store
from townvoice.sources.tables import Table


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's ranked hits and their documents, using precomputed embeddings."""
    inputs = PlanInputs(spark, data_dir)
    return search.semantic_search(inputs["search_requests"], inputs.indexed_corpora())


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vector stores, search them by query text and return hits with excerpts."""
    inputs = PlanInputs(spark, data_dir)
    encoder = word_encoder()
    store_dir = inputs.built_stores(encoder)
    hits = store_search.text_search(
        spark, inputs["search_requests"], store_dir, encoder
    )
    return search_variants.format_hits(hits)


def compact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a few hits per request in a flat schema, filtered by city and rating only."""
    inputs = PlanInputs(spark, data_dir)
    return search_variants.compact_search(
        inputs["search_requests"], inputs.indexed_corpora()
    )


def _import_stores(inputs: PlanInputs, *corpus_names: str) -> Corpora:
    for corpus in corpus_names:
        import_vectors(
            inputs.indexed_corpus(corpus),
            get_vector_store(inputs.spark, inputs.work_dir, corpus),
        )
    return open_stores(inputs.spark, inputs.work_dir)


def _search_imported_stores(inputs: PlanInputs, *corpus_names: str) -> DataFrame:
    return search.semantic_search(
        inputs["search_requests"], _import_stores(inputs, *corpus_names)
    )


def search_with_missing_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a store directory that contains only the business corpus."""
    hits = _search_imported_stores(PlanInputs(spark, data_dir), BUSINESS)
    return hits.select("query_id", "rank", "score", "document_id", "business_name")


def retrieve_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review hits, including backfill, from a store of precomputed review embeddings."""
    return _search_imported_stores(PlanInputs(spark, data_dir), REVIEW).drop(
        "price_range"
    )


def stored_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import precomputed embeddings into reusable stores and run `semantic_search` on them."""
    return _search_imported_stores(PlanInputs(spark, data_dir), *CORPORA)


def nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 nearest reviews for each request, ignoring its search options."""
    inputs = PlanInputs(spark, data_dir)
    return knn_join(inputs.question_vectors(), inputs.review_vectors(), 50)


def pruned_nearest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as `nearest_reviews` from a store, reading mostly quantized vectors."""
    inputs = PlanInputs(spark, data_dir)
    key_columns = ("review_id",)
    layout = replace(DOCUMENT_LAYOUT, order=key_columns, probed=key_columns)
    store = Table(spark, f"{inputs.work_dir}/coded_review_vectors", key_columns, layout)
    store.replace(with_stored_forms(store.arrange(inputs.review_vectors())))
    return pruned_knn_join(inputs.question_vectors(), store.read(), 50)


def request_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per corpus matching each request's filters, to explain low hit counts."""
    inputs = PlanInputs(spark, data_dir)
    requests = prepare_requests(inputs["search_requests"])
    business_counts, review_counts = (
        count_matching_documents(requests, inputs.documents(corpus), corpus).toDF(
            "query_id", f"{corpus}_count"
        )
        for corpus in CORPORA
    )
    return business_counts.join(review_counts, "query_id")


def request_filter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each request filter separately, to show which one to relax."""
    inputs = PlanInputs(spark, data_dir)
    requests = prepare_requests(inputs["search_requests"])
    return per_corpus(
        {
            corpus: count_matching_documents_per_filter(
                requests, inputs.documents(corpus), corpus
            )
            for corpus in CORPORA
        }
    )


def prefiltered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top-k documents, applying its filters before ranking."""
    inputs = PlanInputs(spark, data_dir)
    return filtered_search.prefiltered_search(
        inputs["search_requests"], inputs.indexed_corpora()
    )


def stored_prefiltered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `prefiltered_search` hits and their documents from imported vector stores."""
    inputs = PlanInputs(spark, data_dir)
    corpora = _import_stores(inputs, *CORPORA)
    return filtered_search.prefiltered_hits(inputs["search_requests"], corpora)


def postfilter_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-request recall of the standard postfiltered search against prefiltered search."""
    inputs = PlanInputs(spark, data_dir)
    requests = inputs["search_requests"]
    corpora = inputs.indexed_corpora()
    exact_hits = filtered_search.prefiltered_search(requests, corpora)
    return filtered_search.search_recall(
        requests, search.semantic_search(requests, corpora), exact_hits
    )


def widening_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many candidate reviews each request must fetch for enough to pass its filters."""
    inputs = PlanInputs(spark, data_dir)
    return filtered_search.widening_search(
        inputs["search_requests"], inputs.indexed_corpus(REVIEW)
    )


def recommended_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five open businesses whose positive reviews best match each request."""
    inputs = PlanInputs(spark, data_dir)
    return filtered_search.recommend_businesses(
        inputs["search_requests"],
        inputs["reviews"],
        inputs["review_vectors"],
        inputs["businesses"],
    )


def chunk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top five reviews by best-matching chunk, along with that chunk."""
    inputs = PlanInputs(spark, data_dir)
    encoder = word_encoder()
    store = inputs.output("review_passages")
    store.replace(search_variants.embed_passages(inputs.documents(REVIEW), encoder))
    return search_variants.chunk_search(
        inputs["search_requests"], store.read(), encoder
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 reviews for each query by BM25 score."""
    inputs = PlanInputs(spark, data_dir)
    return keywords.keyword_search(inputs["search_requests"], inputs["reviews"])


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top ten reviews by reciprocal rank fusion of vector and BM25 hits."""
    inputs = PlanInputs(spark, data_dir)
    return keywords.hybrid_search(
        inputs["search_requests"], inputs["reviews"], inputs["review_vectors"]
    )


def diverse_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five reviews per request, balancing relevance and diversity."""
    inputs = PlanInputs(spark, data_dir)
    return search_variants.select_diverse_evidence(
        inputs.question_vectors(), inputs.review_vectors()
    )
