"""Vector searches that filter during scoring, so no matches are lost to post-filtering."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    size,
    struct,
    substr,
    try_divide,
    when,
)
from pyspark.sql.types import StructField, StructType

from townvoice.functions.listings import is_open
from townvoice.functions.matrices import dense_ranks
from townvoice.functions.ratings import POSITIVE, sentiment
from townvoice.operators.cell_index import CellIndex, SearchBudget, search_cells
from townvoice.operators.corpora import Corpora, Corpus
from townvoice.operators.distribution import is_quick_to_read, lookup_join
from townvoice.operators.documents import distinct_reviews
from townvoice.operators.filters import (
    BOTH_CORPORA,
    DEFAULT_TOP_K,
    FILTERS,
    prepare_requests,
    targets_corpus,
)
from townvoice.operators.pruning import pruned_knn_join
from townvoice.operators.ranking import collect_ranked_list, top_n
from townvoice.operators.scans import scan_corpus
from townvoice.operators.search import (
    SearchBatch,
    union_hits,
    create_empty_hits,
    with_document_columns,
)
from townvoice.operators.similarity import (
    FilterConditions,
    InnerProductScorer,
    get_nullable_fields,
    knn_join,
)
from townvoice.schemas import BYTE_CODES, DOCUMENT_PREFIX, LONG, REVIEW
from townvoice.sources.layouts import Keys
from townvoice.sources.workspace import materialize


def _filter_conditions(corpus: str) -> FilterConditions:
    """Convert a corpus's request filters to conditions on `Corpus.filterable_vectors`."""
    equality_filters = tuple(name for name in FILTERS[corpus] if name != "min_stars")
    return FilterConditions(equal=equality_filters, at_least=("min_stars",))


def _filtered_questions(requests: DataFrame, corpus: str) -> DataFrame:
    """Select the id, embedding, depth and filters of the prepared requests that target `corpus`."""
    return requests.filter(targets_corpus(corpus)).select(
        "query_id", "embedding", col("top_k").alias("depth"), *FILTERS[corpus]
    )


def _merge_corpus_rankings(batch: SearchBatch, rankings: list[DataFrame]) -> DataFrame:
    """Merge per-corpus rankings into ``top_k`` rows per request. Businesses rank first on ties."""
    columns = ["query_id", "score", "document_id", "document_type"]
    all_hits = union_hits(
        df[columns] for df in rankings or [create_empty_hits(batch.requests)]
    )
    sort_order = [desc("score"), "document_type", "document_id"]
    ranked = top_n(
        batch.with_request(all_hits), ["query_id"], sort_order, batch.max_top_k
    )
    top_hits = ranked.filter(col("rank") <= col("request.top_k"))
    return top_hits.select("query_id", "rank", *columns[1:])


def _prefilter_vectors(questions: DataFrame, corpus: Corpus) -> tuple[DataFrame, bool]:
    """Return a superset of the vectors matching any question, and whether it is known to be small.

    Filters used by every question are pushed down to the scan. If every question specifies a
    business, the business index supplies the matching review ids so the reader can skip the rest.
    """
    vectors = corpus.filterable_vectors(BYTE_CODES)
    filter_names = FILTERS[corpus.kind]
    num_questions, lowest_min_stars, *filter_counts = questions.agg(
        F.count("*"), F.min("min_stars"), *map(F.count, filter_names)
    ).first()
    if not num_questions:
        return vectors.limit(0), True
    common_filters = [
        name
        for name, count in zip(filter_names, filter_counts, strict=True)
        if count == num_questions
    ]
    filter_keys = {
        name: Keys.of(questions.select(name))
        for name in common_filters
        if name != "min_stars"
    }
    if "business_id" in filter_keys and corpus.by_business is not None:
        business_reviews = corpus.indexed_reviews(filter_keys["business_id"])
        filter_keys["document_id"] = Keys.of(business_reviews.select("document_id"))
    for keys in filter_keys.values():
        vectors = vectors.filter(keys.pushed)
    if "min_stars" in common_filters:
        vectors = vectors.filter(col("min_stars") >= lowest_min_stars)
    return vectors, "document_id" in filter_keys and filter_keys["document_id"].is_exact


def _search_corpus(batch: SearchBatch, corpus: Corpus) -> DataFrame:
    questions = _filtered_questions(batch.requests, corpus.kind)
    n = batch.max_top_k
    conditions = _filter_conditions(corpus.kind)
    if corpus.coded is None or is_quick_to_read(corpus.vectors):
        vectors = corpus.filterable_vectors()
        use_brute_force = True
    else:
        vectors, use_brute_force = _prefilter_vectors(questions, corpus)
    if use_brute_force:
        scorer = InnerProductScorer(batch.decimals, conditions)
        neighbors = knn_join(questions, vectors.drop(BYTE_CODES), n, scorer=scorer)
    else:
        neighbors = pruned_knn_join(questions, vectors, n, batch.decimals, conditions)
    return neighbors.withColumn("document_type", lit(corpus.kind))


def prefiltered_search(requests: DataFrame, corpora: Corpora) -> DataFrame:
    """Return the exact ``top_k`` documents that match each request's filters.

    For large stores, filters are evaluated while scanning the byte codes, and only vectors not
    pruned by the score bounds are fetched. If every request specifies a business, only the reviews
    of those businesses are read.
    """
    prepared = corpora.embed(prepare_requests(requests))
    batch = SearchBatch.of(prepared, decimals=corpora.score_decimals)
    return _merge_corpus_rankings(
        batch, [_search_corpus(batch, corpus) for corpus in corpora]
    )


def prefiltered_hits(
    requests: DataFrame,
    corpora: Corpora,
    *,
    doc_type: str = BOTH_CORPORA,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return `prefiltered_search` hits joined to their documents, in the standard search schema.

    The result can be used to build contexts, answers and citation cards. ``backfilled`` is always
    false because every review of a requested business is ranked by its actual score.
    """
    if not any(corpora):
        return create_empty_hits(requests)
    prepared = corpora.embed(prepare_requests(requests, doc_type, top_k))
    batch = SearchBatch.of(prepared, decimals=corpora.score_decimals)
    ranked = _merge_corpus_rankings(
        batch, [_search_corpus(batch, corpus) for corpus in corpora]
    )
    return with_document_columns(
        batch, ranked.withColumn("backfilled", lit(False)), corpora
    )


def approximate_filtered_search(
    requests: DataFrame,
    indexes: Mapping[str, CellIndex],
    effort: SearchBudget | None = None,
) -> DataFrame:
    """Approximate `prefiltered_search` using a cell index over each corpus's filterable vectors.

    Returns the same number of hits and respects all filters, but may miss some nearest neighbors.
    """
    batch = SearchBatch.of(prepare_requests(requests))
    rankings = []
    for corpus, index in indexes.items():
        questions = _filtered_questions(batch.requests, corpus)
        conditions = _filter_conditions(corpus)
        neighbors = search_cells(questions, index, batch.max_top_k, conditions, effort)
        rankings.append(neighbors.withColumn("document_type", lit(corpus)))
    return _merge_corpus_rankings(batch, rankings)


def search_recall(
    requests: DataFrame, hits: DataFrame, exact_hits: DataFrame
) -> DataFrame:
    """Compute per-request recall of the standard search's `hits` against `exact_hits`."""
    join_keys = ["query_id", "document_id"]
    ground_truth = exact_hits.select(*join_keys, lit(True).alias("exact"))
    joined = ground_truth.join(hits.select(*join_keys, "backfilled"), join_keys, "full")
    overlap_count = count_if(col("exact") & col("backfilled").isNotNull())
    return (
        requests.select("query_id")
        .join(joined, "query_id", "left")
        .groupBy("query_id")
        .agg(
            F.count("exact").alias("exact_hits"),
            F.count("backfilled").alias("returned_hits"),
            count_if("backfilled").alias("backfilled_hits"),
            overlap_count.alias("shared_hits"),
            try_divide(overlap_count, F.count("exact")).alias("recall"),
        )
    )


def _global_ranks(cutoffs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rank each question's cutoff (``score``, ``document_id``) among all vectors, as ``place``."""
    scorer = InnerProductScorer()

    def count_up_to_cutoff(
        queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        counts = np.zeros(queries.num_rows, np.int64)
        cutoff_scores = queries["score"].to_numpy()
        for batch in batches:
            candidate_ids = batch["document_id"].cast(queries["document_id"].type)
            id_ranks = dense_ranks(
                pa.chunked_array([*queries["document_id"].chunks, candidate_ids])
            )
            for query_idx, row_idx, scores in scorer(queries, batch):
                wins_tie = (
                    id_ranks[queries.num_rows + row_idx] <= id_ranks[query_idx, None]
                )
                cutoff = cutoff_scores[query_idx, None]
                counts[query_idx] += (
                    (scores > cutoff) | ((scores == cutoff) & wins_tie)
                ).sum(axis=1)
        yield pa.table({"query_id": queries["query_id"], "count": counts})

    schema = StructType(
        [*get_nullable_fields(cutoffs, "query_id"), StructField("count", LONG)]
    )
    partial_counts = scan_corpus(cutoffs, vectors, count_up_to_cutoff, schema)
    return partial_counts.groupBy("query_id").agg(F.sum("count").alias("place"))


def widening_search(
    requests: DataFrame, reviews: Corpus, overfetch: int = 10
) -> DataFrame:
    """Simulate a search that doubles its fetch size until ``top_k`` reviews pass the filters.

    The initial fetch size is `overfetch` times ``top_k``. Returns the number of ``rounds``, the
    final number of vectors ``fetched``, and the matching ``review_ids``. To avoid repeated searches,
    one scan finds the last required review and a second counts the vectors ranked ahead of it.
    """
    batch = SearchBatch.of(prepare_requests(requests.drop("doc_type")))
    review_id = substr("document_id", lit(len(DOCUMENT_PREFIX[REVIEW]) + 1))
    results = materialize(
        batch.requests.select("query_id", "top_k")
        .join(_search_corpus(batch, reviews), "query_id", "left")
        .groupBy("query_id", "top_k")
        .agg(
            collect_ranked_list(review_id).alias("review_ids"),
            max_by(struct("score", "document_id"), "rank").alias("last"),
        )
    )
    kth_hits = results.filter(size("review_ids") == col("top_k")).select(
        "query_id", "last.*"
    )
    cutoffs = kth_hits.join(batch.requests.select("query_id", "embedding"), "query_id")

    corpus_size = lit(reviews.vectors.count())
    initial_fetch_size = col("top_k") * overfetch
    growth_factor = ceil(coalesce("place", corpus_size) / initial_fetch_size)
    doublings = when(growth_factor > 1, length(F.bin(growth_factor - 1))).otherwise(0)
    return results.join(
        _global_ranks(cutoffs, reviews.vectors), "query_id", "left"
    ).select(
        "query_id",
        (doublings + 1).alias("rounds"),
        least(initial_fetch_size * F.pow(2, doublings).cast("long"), corpus_size).alias(
            "fetched"
        ),
        "review_ids",
    )


def recommend_businesses(
    requests: DataFrame,
    reviews: DataFrame,
    review_vectors: DataFrame,
    businesses: DataFrame,
    n: int = 5,
    num_neighbors: int = 100,
) -> DataFrame:
    """Return the `n` open businesses whose positive reviews best match each question.

    Results are restricted to the request's city, if set. Businesses are ranked by summing the
    scores of the `num_neighbors` nearest positive reviews by business.
    """
    open_businesses = businesses.filter(is_open()).select(
        "business_id", lower("city").alias("city")
    )
    positive_reviews = reviews.filter(sentiment() == POSITIVE).select(
        "review_id", "business_id"
    )
    reviews_with_city = lookup_join(
        positive_reviews, open_businesses, ["business_id"], "review_id", "inner"
    )
    candidates = distinct_reviews(reviews_with_city).join(
        review_vectors.drop("business_id"), "review_id"
    )
    questions = prepare_requests(requests).select("query_id", "embedding", "city")
    city_scorer = InnerProductScorer(conditions=FilterConditions(equal=("city",)))
    neighbors = knn_join(
        questions, candidates, num_neighbors, scorer=city_scorer, carry=["business_id"]
    )
    business_scores = neighbors.groupBy("query_id", "business_id").agg(
        F.count("*").alias("support"),
        F.sum("score").alias("score"),
        min_by("review_id", "rank").alias("best_review_id"),
    )
    top_businesses = top_n(
        business_scores, ["query_id"], [desc("score"), "business_id"], n
    )
    business_names = businesses.select(
        "business_id", col("name").alias("business_name")
    )
    return top_businesses.join(business_names, "business_id").select(
        "query_id",
        "rank",
        "business_id",
        "business_name",
        "support",
        "score",
        "best_review_id",
    )
