"""Prepare search requests and apply their metadata filters.

A filter is disabled if its value is null, empty or zero. A null document value never matches an
active filter. Filter values can be literals or columns of a request joined to the documents.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    when,
    zeroifnull,
)

from townvoice.functions.text import null_if_empty
from townvoice.operators.documents import rating_of
from townvoice.schemas import BUSINESS, CORPORA, REVIEW, SEARCH_OPTIONS

BOTH_CORPORA = "all"
DEFAULT_TOP_K = 5

# Request filter columns per corpus. Listings have no sentiment, and business_id only filters
# reviews so that the profiles of other businesses remain searchable.
FILTERS = {
    BUSINESS: ("city", "min_stars"),
    REVIEW: ("city", "min_stars", "sentiment", "business_id"),
}


def request_filter_value(name: str, value: Column | str | float | None) -> Column:
    """Normalize a request's filter value for comparison. Returns null if the filter is disabled."""
    typed_value = lit(value).cast(SEARCH_OPTIONS[name].dataType)
    if name == "min_stars":
        return nullif(typed_value, lit(0.0))
    return null_if_empty(typed_value if name == "business_id" else lower(typed_value))


def document_filter_value(name: str, documents: DataFrame) -> Column:
    """Normalize a document column for comparison and alias it to the filter name."""
    if name == "min_stars":
        return rating_of(documents).alias(name)
    return col(name) if name == "business_id" else lower(name).alias(name)


def _passes_filter(name: str, documents: DataFrame, filter_value: Column) -> Column:
    doc_value = document_filter_value(name, documents)
    return filter_value.isNull() | (
        doc_value >= filter_value if name == "min_stars" else doc_value == filter_value
    )


def _filter(
    documents: DataFrame, name: str, value: Column | str | float | None
) -> DataFrame:
    return documents.filter(
        _passes_filter(name, documents, request_filter_value(name, value))
    )


def filter_city(documents: DataFrame, city: Column | str | None) -> DataFrame:
    """Filter documents by city. Matching is case-insensitive, but whitespace is significant."""
    return _filter(documents, "city", city)


def filter_min_stars(
    documents: DataFrame, min_stars: Column | float | None
) -> DataFrame:
    """Filter businesses or reviews to those rated at least `min_stars`."""
    return _filter(documents, "min_stars", min_stars)


def filter_sentiment(reviews: DataFrame, sentiment: Column | str | None) -> DataFrame:
    """Filter review documents by sentiment, ignoring case."""
    return _filter(reviews, "sentiment", sentiment)


def filter_business(reviews: DataFrame, business_id: Column | str | None) -> DataFrame:
    """Filter review documents by business id."""
    return _filter(reviews, "business_id", business_id)


def passes_all_filters(
    documents: DataFrame, request: Column, names: tuple[str, ...]
) -> Column:
    """Build a predicate that requires all named filters of `request`, a prepared request struct."""
    return reduce(
        and_, [_passes_filter(name, documents, request[name]) for name in names]
    )


def prepare_requests(
    requests: DataFrame, doc_type: str = BOTH_CORPORA, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Fill missing or null search options with defaults and normalize filter values."""
    options = {
        option.name: col(option.name) if option.name in requests.columns else lit(None)
        for option in SEARCH_OPTIONS
    }
    return requests.withColumns(
        {
            "doc_type": coalesce(options["doc_type"], lit(doc_type)),
            "top_k": coalesce(options["top_k"], lit(top_k)).cast("long"),
            **{
                name: request_filter_value(name, options[name])
                for name in FILTERS[REVIEW]
            },
        }
    )


def targets_corpus(corpus: str | Column) -> Column:
    """Build a predicate that matches the prepared requests targeting `corpus`."""
    return col("doc_type").isin(BOTH_CORPORA, corpus)


def route_doc_type(requests: DataFrame) -> DataFrame:
    """Explode prepared requests to one row per target ``document_type``, dropping unknown types."""
    routes = requests.withColumn("document_type", explode(lit(list(CORPORA))))
    return routes.filter(targets_corpus(col("document_type")))


def count_matching_documents(
    requests: DataFrame, documents: DataFrame, corpus: str
) -> DataFrame:
    """Count the distinct documents in a corpus that match each prepared request, as ``admitted``.

    Counts are pre-aggregated for every combination of active and disabled equality filters, so
    each request needs only an equi-join rather than a comparison against every document.
    """
    equality_filters = [name for name in FILTERS[corpus] if name != "min_stars"]
    # Requests never filter on "", so it is a safe sentinel for document nulls. Null is the wildcard.
    filter_columns = [
        coalesce(document_filter_value(name, documents), lit("")).alias(name)
        for name in equality_filters
    ]
    deduplicated = documents.select(
        "document_id", rating_of(documents), *filter_columns
    ).distinct()
    counts = deduplicated.groupBy("rating", *equality_filters).count()
    for name in equality_filters:
        counts = counts.withColumn(name, explode(array(name, lit(None))))
    join_key = struct(*equality_filters).alias("choice")
    counts_by_key = counts.groupBy(join_key, "rating").agg(
        F.sum("count").alias("count")
    )

    corpus_requests = requests.filter(targets_corpus(corpus)).select(
        "query_id", "min_stars", join_key
    )
    matched = filter_min_stars(
        corpus_requests.join(counts_by_key, "choice"), col("min_stars")
    )
    match_counts = matched.groupBy("query_id").agg(F.sum("count").alias("count"))
    all_requests = requests.select("query_id").join(match_counts, "query_id", "left")
    return all_requests.select("query_id", zeroifnull("count").alias("admitted"))


def count_matching_documents_per_filter(
    requests: DataFrame, documents: DataFrame, corpus: str
) -> DataFrame:
    """Count the matches for each active ``filter`` in isolation, per request targeting `corpus`."""
    filter_names = FILTERS[corpus]
    active_filters = array_compact(
        array([when(isnotnull(name), name) for name in filter_names])
    )
    exploded = requests.filter(targets_corpus(corpus)).withColumn(
        "filter", explode(active_filters)
    )
    masked_filters = {
        name: when(col("filter") == name, col(name)) for name in filter_names
    }
    single_filter_requests = exploded.withColumns(
        {"query_id": struct("query_id", "filter"), **masked_filters}
    )
    return count_matching_documents(single_filter_requests, documents, corpus).select(
        "query_id.*", "admitted"
    )
