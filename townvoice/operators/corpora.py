"""Searchable corpora of documents and their embeddings."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from townvoice.models.encoders import Encoder
from townvoice.operators.documents import rating_of
from townvoice.operators.embedding import embed_questions
from townvoice.operators.filters import FILTERS, document_filter_value
from townvoice.schemas import BYTE_CODES
from townvoice.sources.layouts import Keys
from townvoice.sources.workspace import materialize

# Precision limit of float32 unit vectors; encoded texts with closer scores are treated as ties.
ENCODED_SCORE_DECIMALS = 6

Describe = Callable[[DataFrame], DataFrame]


def _identity(documents: DataFrame) -> DataFrame:
    return documents


@dataclass(frozen=True)
class Corpus:
    """The documents of one `kind` (business or review) and their `vectors`.

    `rows` holds gold documents, or source rows that `describe` converts to gold documents, in which
    case a search converts only its hits. Rows have a ``document_id``; reviews also have
    ``business_id``, ``stars`` and ``sentiment``. If rows include `FILE_COLUMN`, text is read only
    from files that contain hits.

    Vectors have a ``document_id`` and an ``embedding``. If they come from a separate index, either
    side may have unmatched ids. If vectors are stored with their documents, `embedded` holds both
    and searches skip the join.

    A vector store also provides `coded`, the vectors with their byte codes. `by_business` holds the
    ids, stars and sentiments of reviews that have a vector, clustered by business.
    """

    kind: str
    rows: DataFrame
    vectors: DataFrame
    describe: Describe = _identity
    embedded: DataFrame | None = None
    coded: DataFrame | None = None
    by_business: DataFrame | None = None

    @classmethod
    def from_store(
        cls, kind: str, store: DataFrame, by_business: DataFrame | None = None
    ) -> "Corpus":
        """Build a corpus from a vector store, where orphaned vectors have null document columns."""
        if "review_date" in store.columns:
            store = store.withColumn("review_date", col("review_date").cast("date"))
        embedded = store.filter(isnotnull("document_type"))
        vectors = store.select("document_id", "embedding")
        coded = (
            store.select(*vectors.columns, BYTE_CODES)
            if BYTE_CODES in store.columns
            else None
        )
        rows = embedded.drop("embedding", BYTE_CODES)
        return cls(
            kind, rows, vectors, embedded=embedded, coded=coded, by_business=by_business
        )

    def documents(self, among: DataFrame | None = None) -> DataFrame:
        """Return the gold documents, optionally only those whose ``document_id`` is in `among`."""
        rows = (
            self.rows
            if among is None
            else self.rows.join(among, "document_id", "left_semi")
        )
        return self.describe(rows)

    def near(self, *keys: Keys) -> "Corpus":
        """Return a copy with `rows` pruned by the keys' applicable pushdown filters.

        Non-matching rows may remain.
        """
        filters = (
            key.pushed
            for key in keys
            if set(key.rows.columns) <= set(self.rows.columns)
        )
        return replace(self, rows=reduce(DataFrame.where, filters, self.rows))

    def indexed_reviews(self, businesses: Keys) -> DataFrame:
        """Return the id, rating and sentiment of each review of `businesses` that has a vector."""
        reviews = businesses.select(
            self.rows if self.by_business is None else self.by_business
        )
        metadata = reviews.select(
            "document_id", "business_id", rating_of(reviews), "sentiment"
        )
        if self.by_business is not None:
            return metadata
        deduplicated = metadata.dropDuplicates(["document_id"])
        if self.embedded is not None:
            return deduplicated
        return deduplicated.join(
            self.vectors.select("document_id"), "document_id", "left_semi"
        )

    def filterable_vectors(self, *extra_cols: str) -> DataFrame:
        """Return the vectors that have a document, with the columns that requests filter on.

        For a vector store, `extra_cols` selects additional columns, such as the byte codes.
        """
        documents = self.documents() if self.embedded is None else self.embedded
        filter_cols = [
            document_filter_value(name, documents) for name in FILTERS[self.kind]
        ]
        if self.embedded is not None:
            return documents.select(
                "document_id", *filter_cols, "embedding", *extra_cols
            )
        metadata = documents.select("document_id", *filter_cols).dropDuplicates(
            ["document_id"]
        )
        return metadata.join(self.vectors, "document_id")


@dataclass(frozen=True)
class Corpora:
    """The corpora available to a search. A corpus that has not been built is None.

    `encoder` is the model that produced their vectors. If None, requests must include embeddings.
    """

    businesses: Corpus | None = None
    reviews: Corpus | None = None
    encoder: Encoder | None = None

    def __iter__(self) -> Iterator[Corpus]:
        return (corpus for corpus in (self.businesses, self.reviews) if corpus)

    @property
    def score_decimals(self) -> int | None:
        """Decimal places to round scores to before comparing them, or None for no rounding."""
        return ENCODED_SCORE_DECIMALS if self.encoder else None

    def embed(self, requests: DataFrame) -> DataFrame:
        """Return the requests with an ``embedding`` in the same vector space as the corpora."""
        if self.encoder:
            return materialize(embed_questions(requests, self.encoder))
        if "embedding" not in requests.columns:
            raise ValueError(
                "requests need an embedding, because the corpora have no encoder"
            )
        return requests
