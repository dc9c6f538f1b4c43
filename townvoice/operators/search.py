"""Standard semantic search over a batch of requests.

The search over-fetches nearest neighbours by a multiple of ``top_k``, then post-filters them.
Scoring therefore reads only ids and vectors, but a selective filter can leave fewer than ``top_k``
hits. `townvoice.operators.filtered_search` does not have this limitation.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    nvl2,
    row_number,
    struct,
)

from townvoice.operators.corpora import Corpora, Corpus
from townvoice.operators.distribution import broadcast_if_small, is_quick_to_read
from townvoice.operators.documents import rating_of
from townvoice.operators.filters import (
    BOTH_CORPORA,
    DEFAULT_TOP_K,
    FILTERS,
    passes_all_filters,
    prepare_requests,
    targets_corpus,
)
from townvoice.operators.pruning import prune_vectors, rescore
from townvoice.operators.ranking import top_n
from townvoice.operators.similarity import InnerProductScorer, knn_join
from townvoice.schemas import BUSINESS, REVIEW
from townvoice.sources.layouts import Keys
from townvoice.sources.tables import FILE_COLUMN
from townvoice.sources.workspace import materialize

BACKFILL_SCORE = 0.5
BACKFILL_FILTERS = ("min_stars", "sentiment")

# Document columns returned with each hit. Columns missing from a corpus are null.
DOCUMENT_COLUMNS = {
    "document_id": "string",
    "document_type": "string",
    "business_id": "string",
    "business_name": "string",
    "city": "string",
    "state": "string",
    "primary_category": "string",
    "rating": "double",
    "price_range": "string",
    "sentiment": "string",
    "review_date": "date",
    "document_text": "string",
}


@dataclass(frozen=True)
class OverfetchFactors:
    """Multipliers of ``top_k`` that set how many vectors are fetched before filtering."""

    businesses: int = 3
    reviews: int = 10
    reviews_of_one_business: int = 500

    def depth(self, corpus: str) -> Column:
        """The number of vectors that each prepared request fetches from a corpus."""
        if corpus == BUSINESS:
            return col("top_k") * self.businesses
        factor = nvl2(
            "business_id", lit(self.reviews_of_one_business), lit(self.reviews)
        )
        return col("top_k") * factor


@dataclass(frozen=True)
class SearchBatch:
    """Prepared requests with a positive ``top_k``, and the statistics used to plan the search."""

    requests: DataFrame
    overfetch: OverfetchFactors
    decimals: int | None
    max_top_k: int
    max_depth: int
    max_candidates: int
    names_businesses: bool

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        overfetch: OverfetchFactors | None = None,
        decimals: int | None = None,
    ) -> "SearchBatch":
        """Build a batch and compute its statistics from prepared requests with embeddings."""
        overfetch = overfetch or OverfetchFactors()
        active_requests = requests.filter("top_k >= 1")
        depth = overfetch.depth(BUSINESS) + overfetch.depth(REVIEW)
        *bounds, scoped_count = active_requests.agg(
            F.max("top_k"),
            F.max(depth),
            F.sum(depth + col("top_k")),
            count("business_id"),
        ).first()
        return cls(
            active_requests,
            overfetch,
            decimals,
            *(bound or 1 for bound in bounds),
            scoped_count > 0,
        )

    def small(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint if `max_candidates`, an upper bound on the row count, is small."""
        return broadcast_if_small(rows, self.max_candidates)

    def with_request(self, rows: DataFrame, on: str = "query_id") -> DataFrame:
        """Join rows to their requests, adding the limit and filters as the struct ``request``."""
        request = struct("query_id", "top_k", *FILTERS[REVIEW]).alias("request")
        return rows.join(self.small(self.requests.select(on, request)), on)


def _find_prunable_requests(
    batch: SearchBatch, reviews: Corpus, candidates: DataFrame
) -> Keys:
    """Return the ids of business-scoped requests whose reviews were all pruned by score bounds."""
    scoped_requests = batch.requests.select("query_id", "business_id").dropna()
    scoped_reviews = reviews.indexed_reviews(
        Keys.of(scoped_requests.select("business_id"))
    )
    matched = (
        candidates.join(scoped_reviews, "document_id")
        .select(scoped_requests.columns)
        .distinct()
    )
    unmatched = scoped_requests.join(matched, scoped_requests.columns, "left_anti")
    matched_for_all_queries = matched.filter(isnull("query_id")).select("business_id")
    return Keys.of(
        unmatched.join(matched_for_all_queries, "business_id", "left_anti").select(
            "query_id"
        )
    )


def get_nearest_candidates(batch: SearchBatch, corpus: Corpus) -> DataFrame:
    """Return the over-fetched nearest neighbours of the requests that target this corpus.

    In a large store, a request is skipped if pruning shows that no candidate can pass its filters.
    """
    depth = batch.overfetch.depth(corpus.kind).alias("depth")
    questions = batch.requests.filter(targets_corpus(corpus.kind)).select(
        "query_id", "embedding", depth
    )
    if corpus.coded is None or is_quick_to_read(corpus.vectors):
        scorer = InnerProductScorer(batch.decimals)
        neighbors = knn_join(questions, corpus.vectors, batch.max_depth, scorer=scorer)
    else:
        pruned = prune_vectors(questions, corpus.coded, batch.max_depth, batch.decimals)
        if batch.names_businesses and corpus.by_business is not None:
            pruned = map(
                _find_prunable_requests(batch, corpus, pruned[1]).exclude, pruned
            )
        neighbors = rescore(*pruned, corpus.coded, batch.max_depth, batch.decimals)
    return neighbors.selectExpr(
        "query_id", "document_id", "score", "false AS backfilled"
    )


def get_backfill_candidates(batch: SearchBatch, reviews: Corpus) -> DataFrame:
    """Return fallback candidates for business-scoped requests, in case they get too few hits.

    These are the business's first ``top_k`` indexed reviews by id that pass the rating and
    sentiment filters. ``top_k`` is always enough, since any that is also a vector search hit still
    fills a slot.
    """
    batch = replace(batch, requests=batch.requests.filter(targets_corpus(REVIEW)))
    indexed_reviews = reviews.indexed_reviews(
        Keys.of(batch.requests.select("business_id"))
    )
    # Filters treat all reviews in a group the same, so cap each group before joining to requests.
    group_keys = ["business_id", "rating", "sentiment"]
    capped_reviews = top_n(
        indexed_reviews, group_keys, ["document_id"], batch.max_top_k
    )

    joined = batch.with_request(capped_reviews, on="business_id")
    filtered = joined.filter(
        passes_all_filters(joined, col("request"), BACKFILL_FILTERS)
    )
    ranked = top_n(filtered, ["request.query_id"], ["document_id"], batch.max_top_k)
    return ranked.filter("rank <= request.top_k").selectExpr(
        "request.query_id",
        "document_id",
        f"{BACKFILL_SCORE}D AS score",
        "true AS backfilled",
    )


def select_hit_columns(documents: DataFrame, *leading_columns: str) -> DataFrame:
    """Project gold documents of either corpus to `leading_columns`, then `DOCUMENT_COLUMNS`."""
    with_rating = documents.withColumn("rating", rating_of(documents))
    columns = [
        name if name in with_rating.columns else f"{data_type}(null) AS {name}"
        for name, data_type in DOCUMENT_COLUMNS.items()
    ]
    return with_rating.selectExpr(*leading_columns, *columns)


def attach_metadata(candidates: DataFrame, corpus: Corpus) -> DataFrame:
    """Add `DOCUMENT_COLUMNS` and `FILE_COLUMN`, dropping candidates not found in this corpus."""
    documents = corpus.documents(among=candidates)
    file_expr = (
        FILE_COLUMN
        if FILE_COLUMN in documents.columns
        else f"string(null) AS {FILE_COLUMN}"
    )
    return select_hit_columns(documents, file_expr).join(candidates, "document_id")


def filter_candidates(
    batch: SearchBatch, candidates: DataFrame, corpus: Corpus
) -> DataFrame:
    """Return a corpus's unranked hits: candidates that are backfilled or pass the filters."""
    enriched = batch.with_request(attach_metadata(candidates, corpus))
    passes_filters = passes_all_filters(enriched, col("request"), FILTERS[corpus.kind])
    return enriched.filter(col("backfilled") | passes_filters).selectExpr(
        "query_id",
        "request.top_k",
        "score",
        "backfilled",
        *DOCUMENT_COLUMNS,
        FILE_COLUMN,
    )


def union_hits(hits: Iterable[DataFrame]) -> DataFrame:
    """Union the unranked hits or candidates of several corpora by column name."""
    return reduce(DataFrame.unionByName, hits)


def create_empty_hits(requests: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the ranked hits schema, for a search with no corpora."""
    column_types = {
        "rank": "int",
        "score": "double",
        "backfilled": "boolean",
        **DOCUMENT_COLUMNS,
    }
    null_exprs = [
        f"{data_type}(null) AS {name}" for name, data_type in column_types.items()
    ]
    return requests.selectExpr("query_id", *null_exprs).limit(0)


def rank_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits, keep each request's ``top_k`` and rank them from 1 by descending score.

    Backfilled rows only fill slots left empty by vector search hits, but are then ranked by score.
    Ties go to businesses, then reviews, then backfilled rows, then the smaller id.
    """
    request_window = Window.partitionBy("query_id")
    tiebreakers = ["document_type", "document_id"]
    selection_window = request_window.orderBy("backfilled", desc("score"), *tiebreakers)
    ranking_window = request_window.orderBy(desc("score"), "backfilled", *tiebreakers)
    return (
        top_n(hits, ["query_id", "document_id"], ["backfilled"], 1)
        .withColumn("rank", row_number().over(selection_window))
        .filter("rank <= top_k")
        .withColumn("rank", row_number().over(ranking_window))
        .select("query_id", "rank", *hits.drop("query_id", "top_k").columns)
    )


def with_document_columns(
    batch: SearchBatch, ranked_hits: DataFrame, corpora: Corpora
) -> DataFrame:
    """Re-read `DOCUMENT_COLUMNS` for the final hits, so ranking reads only the columns it uses."""
    leading_columns = ["query_id", "rank", "score", "backfilled"]
    lookup_columns = [
        name for name in ("document_id", FILE_COLUMN) if name in ranked_hits.columns
    ]
    ranked_hits = materialize(ranked_hits.select(*leading_columns, *lookup_columns))
    lookup_keys = [Keys.of(ranked_hits.select(name)) for name in lookup_columns]
    ids = batch.small(lookup_keys[0].rows)
    pruned_corpora = [corpus.near(*lookup_keys) for corpus in corpora]
    documents = union_hits(
        select_hit_columns(corpus.documents(among=ids)) for corpus in pruned_corpora
    )
    enriched = ranked_hits.join(
        documents.dropDuplicates(["document_id"]), "document_id"
    )
    return enriched.select(*leading_columns, *DOCUMENT_COLUMNS)


def semantic_search(
    requests: DataFrame,
    corpora: Corpora,
    *,
    doc_type: str = BOTH_CORPORA,
    top_k: int = DEFAULT_TOP_K,
    overfetch: OverfetchFactors | None = None,
) -> DataFrame:
    """Return the ranked hits for each request, with their document columns.

    A request has a unique ``query_id``, a ``question`` (or an ``embedding``, if the corpora have no
    encoder) and any of `townvoice.schemas.SEARCH_OPTIONS`. `doc_type` and `top_k` are defaults for
    requests that omit them. Each request's hits are independent of the other requests.

    The vectors, or their quantized byte codes in a large store, are scanned once, eagerly. In large
    corpora, the filter columns are then looked up by candidate id, and all other columns are read
    for the final hits only.
    """
    if not any(corpora):
        return create_empty_hits(requests)
    prepared_requests = corpora.embed(prepare_requests(requests, doc_type, top_k))
    batch = SearchBatch.of(prepared_requests, overfetch, corpora.score_decimals)
    candidate_sets = [get_nearest_candidates(batch, corpus) for corpus in corpora]
    if corpora.reviews and batch.names_businesses:
        candidate_sets.append(get_backfill_candidates(batch, corpora.reviews))
    candidates = batch.small(materialize(union_hits(candidate_sets)))

    def get_unranked_hits(target_corpora: Iterable[Corpus]) -> DataFrame:
        return union_hits(
            filter_candidates(batch, candidates, corpus) for corpus in target_corpora
        )

    if all(is_quick_to_read(corpus.rows) for corpus in corpora):
        return rank_hits(get_unranked_hits(corpora).drop(FILE_COLUMN))
    ids = Keys.of(candidates.select("document_id"))
    return with_document_columns(
        batch,
        rank_hits(get_unranked_hits(corpus.near(ids) for corpus in corpora)),
        corpora,
    )
