"""Maintain materialized dashboard pages and the business search index from change feeds.

A page lookup reads one row, and a term search reads the postings of a single trigram. Each derived
table is refreshed incrementally from its upstream tables::

    reviews ---> summaries --+--> pages
    listings ----------------+
        +------> postings ------> trigram_counts
"""

from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from townvoice.jobs.changes import CDC_METADATA_COLUMNS, merge_changes
from townvoice.jobs.derived import follow, is_current
from townvoice.jobs.portal import to_terms_df
from townvoice.operators.changes import with_change_version
from townvoice.operators.directory import page_columns, search_businesses
from townvoice.operators.distribution import lookup_join
from townvoice.operators.page_summaries import (
    RATING_COLUMNS,
    compose_pages,
    update_summaries,
    summarize_reviews,
)
from townvoice.operators.trigrams import (
    count_postings,
    update_posting_counts,
    revise_postings,
    search_postings,
    build_trigram_postings,
)
from townvoice.sources.layouts import Keys, ParquetLayout
from townvoice.sources.tables import Table, union_with_tombstones
from townvoice.sources.workspace import materialize

LISTING_COLUMNS = (
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "categories",
    "review_count",
    "is_open",
)

_BUSINESS = ("business_id",)
_TRIGRAM = ("trigram",)


@dataclass(frozen=True)
class OwnerPages:
    """Manages the owner dashboard tables in `folder`.

    A lookup reads at most one row group of `group_rows` rows per key.
    """

    spark: SparkSession
    folder: str
    group_rows: int = 16_384

    @property
    def listings(self) -> Table:
        """The `LISTING_COLUMNS` of all non-deleted listings."""
        return self._table("listings", _BUSINESS, tracked=LISTING_COLUMNS, is_fed=True)

    @property
    def reviews(self) -> Table:
        """All non-deleted reviews without their text, clustered by business."""
        return self._table(
            "reviews", ("review_id",), _BUSINESS, RATING_COLUMNS, is_fed=True
        )

    @property
    def summaries(self) -> Table:
        """Review aggregates and latest reviews per business id, including ids with no listing."""
        return self._table("summaries", _BUSINESS, tracked=_BUSINESS)

    @property
    def pages(self) -> Table:
        """The current dashboard page for each listing."""
        return self._table("pages", _BUSINESS)

    @property
    def postings(self) -> Table:
        """The inverted index from trigrams in searchable fields to listings."""
        return self._table("postings", _TRIGRAM + _BUSINESS, tracked=_TRIGRAM)

    @property
    def trigram_counts(self) -> Table:
        """The number of postings per trigram."""
        return self._table("trigram_counts", _TRIGRAM)

    def build(self, businesses: DataFrame, reviews: DataFrame) -> None:
        """Rebuild all tables from deduplicated raw listings and reviews."""
        for table, df in ((self.listings, businesses), (self.reviews, reviews)):
            table.replace(
                table.arrange(with_change_version(df.select(*table.tracked).distinct()))
            )
        self.catch_up()

    def apply_changes(
        self, business_changes: DataFrame, review_changes: DataFrame
    ) -> None:
        """Apply the latest valid change per id, then refresh derived tables with `catch_up`.

        This is idempotent and independent of the order in which changes arrive.
        """
        for table, feed in (
            (self.listings, business_changes),
            (self.reviews, review_changes),
        ):
            if not feed.isEmpty():
                columns = (*table.tracked, *CDC_METADATA_COLUMNS)
                merge_changes(table, feed, *table.key, methodcaller("select", *columns))
        self.catch_up()

    def catch_up(self) -> None:
        """Refresh all derived tables, which also completes an interrupted job."""
        self.listings.recover()
        self.reviews.recover()
        listings = self.listings.read()
        reviews = self.reviews.read()
        follow(
            self.summaries,
            [self.reviews],
            lambda: summarize_reviews(reviews),
            lambda changes: update_summaries(self.summaries.read(), changes, reviews),
        )
        follow(
            self.pages,
            [self.listings, self.summaries],
            lambda: compose_pages(listings, self.summaries.read()),
            self._revise_pages,
        )
        follow(
            self.postings,
            [self.listings],
            lambda: build_trigram_postings(listings),
            revise_postings,
        )
        follow(
            self.trigram_counts,
            [self.postings],
            lambda: count_postings(self.postings.read()),
            lambda changes: update_posting_counts(self.trigram_counts.read(), changes),
        )

    def page(self, business_id: str) -> DataFrame:
        """Return a business's page without reading reviews; empty if it has no listing."""
        return self.pages.read().filter(col("business_id") == business_id)

    def find(self, terms: DataFrame | str) -> DataFrame:
        """Search businesses by one term or a DataFrame with ``term_id`` and ``term``.

        Falls back to scanning the listings if the postings are stale (e.g. after an interrupted job).
        """
        terms = to_terms_df(self.spark, terms)
        listings = self.listings.read()
        if not (
            is_current(self.postings, self.listings) and self.trigram_counts.exists()
        ):
            return search_businesses(listings, terms)
        return search_postings(
            listings, self.postings.read(), self.trigram_counts.read(), terms
        )

    def browse(self, terms: DataFrame | str) -> DataFrame:
        """Return the results of `find` joined with each business's page."""
        matches = materialize(
            self.find(terms).select("term_id", "rank", "business_id", "label")
        )
        matched_pages = Keys.of(matches.select("business_id")).select(self.pages.read())
        joined = lookup_join(matches, matched_pages, _BUSINESS, "term_id", "inner")
        return joined.select(*matches.columns, *page_columns())

    def _revise_pages(
        self, listing_changes: DataFrame, summary_changes: DataFrame
    ) -> DataFrame:
        changed_keys = Keys.of(
            listing_changes.select(*_BUSINESS).union(summary_changes.select(*_BUSINESS))
        )
        listings, summaries = (
            changed_keys.select(t.read()) for t in (self.listings, self.summaries)
        )
        deleted_keys = changed_keys.rows.join(listings, "business_id", "left_anti")
        return union_with_tombstones(compose_pages(listings, summaries), deleted_keys)

    def _table(
        self,
        name: str,
        key: tuple[str, ...],
        cluster_by: tuple[str, ...] = (),
        tracked: tuple[str, ...] = (),
        is_fed: bool = False,
    ) -> Table:
        layout = ParquetLayout(
            cluster_by + key, cluster_by + key[:1], group_rows=self.group_rows
        )
        return Table(self.spark, f"{self.folder}/{name}", key, layout, tracked, is_fed)
