"""Business selector search backed by a stored trigram inverted index.

Every match for a term contains all trigrams of the term's literal text. The posting list of its
rarest trigram therefore covers all matches, so only those listings are read and checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    isnull,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from townvoice.operators.directory import (
    LIST_LENGTH,
    directory_entries,
    top_matches,
    match_businesses,
    pattern_matches,
    searched_text,
    normalize_search_terms,
    with_regex,
)
from townvoice.operators.distribution import lookup_join
from townvoice.sources.layouts import Keys
from townvoice.sources.tables import DELETED_COLUMN, SIGN_COLUMN
from townvoice.sources.workspace import materialize


def _extract_trigrams(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=([^%_]{3}))."), 1))


def build_trigram_postings(businesses: DataFrame) -> DataFrame:
    """Return each distinct ``trigram`` in a listing's searchable fields with its ``business_id``."""
    trigram = explode(_extract_trigrams(searched_text())).alias("trigram")
    return directory_entries(businesses).select(trigram, "business_id")


def revise_postings(changes: DataFrame) -> DataFrame:
    """Return the postings to insert or delete, given listing changes marked by `SIGN_COLUMN`."""
    added, removed = (
        build_trigram_postings(changes.filter(col(SIGN_COLUMN) == sign)).withColumn(
            SIGN_COLUMN, lit(sign)
        )
        for sign in (1, -1)
    )
    net_changes = (
        added.union(removed)
        .groupBy("trigram", "business_id")
        .agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN))
    )
    return (
        net_changes.filter(col(SIGN_COLUMN) != 0)
        .withColumn(DELETED_COLUMN, col(SIGN_COLUMN) < 0)
        .drop(SIGN_COLUMN)
    )


def count_postings(postings: DataFrame) -> DataFrame:
    """Count the ``listings`` that contain each ``trigram``."""
    return postings.groupBy("trigram").agg(count("*").alias("listings"))


def update_posting_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return new counts for the affected trigrams, given posting changes marked by `SIGN_COLUMN`."""
    previous_counts = Keys.of(changes.select("trigram")).select(counts)
    grouped = previous_counts.union(changes.select("trigram", SIGN_COLUMN)).groupBy(
        "trigram"
    )
    total = F.sum("listings")
    return grouped.agg(total.alias("listings"), (total == 0).alias(DELETED_COLUMN))


def search_postings(
    businesses: DataFrame,
    postings: DataFrame,
    counts: DataFrame,
    terms: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return the same rows as `search_businesses`, using the postings and counts of `businesses`.

    Only terms without three consecutive literal characters fall back to a full scan of listings.
    """
    normalized_terms = normalize_search_terms(terms)
    patterns = normalized_terms.select("pattern").distinct()
    trigrams = materialize(
        patterns.withColumn("trigram", explode_outer(_extract_trigrams("pattern")))
    )
    trigram_counts = trigrams.join(
        Keys.of(trigrams.select("trigram")).select(counts), "trigram", "left"
    )
    rarest_trigram = min_by("trigram", struct(zeroifnull("listings"), "trigram")).alias(
        "trigram"
    )
    index_probes = materialize(
        with_regex(trigram_counts.groupBy("pattern").agg(rarest_trigram))
    )

    matched_postings = materialize(
        Keys.of(index_probes.select("trigram")).select(postings)
    )
    listings = directory_entries(
        Keys.of(matched_postings.select("business_id")).select(businesses)
    )
    candidate_pairs = lookup_join(
        matched_postings, index_probes, ["trigram"], "business_id", "inner"
    )
    candidates = candidate_pairs.join(listings, "business_id")
    matches = candidates.filter(pattern_matches()).select(*listings.columns, "pattern")
    # Wrapping patterns in Keys gives them a known size, so a small set is broadcast, not shuffled.
    if (
        full_scan_patterns := Keys.of(
            index_probes.filter(isnull("trigram")).select("pattern")
        )
    ).count:
        matches = matches.unionByName(
            match_businesses(directory_entries(businesses), full_scan_patterns.rows)
        )
    return top_matches(normalized_terms, matches, n)
