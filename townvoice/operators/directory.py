"""Business directory search and dashboard pages for the businesses that owners select."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    desc_nulls_last,
    explode,
    ifnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    row_number,
    struct,
    translate,
    when,
    zeroifnull,
)

from townvoice.functions.listings import primary_category
from townvoice.functions.text import null_if_empty, strip
from townvoice.operators.distribution import lookup_join, prefilter, spread
from townvoice.operators.documents import label_sentiment
from townvoice.operators.feedback import PAGE_LISTS, page_list_candidates, page_lists
from townvoice.operators.kpis import (
    sum_review_stats,
    business_dashboard,
    business_review_stats,
    profile_columns,
    derive_kpis,
)
from townvoice.operators.ranking import or_empty, top_n
from townvoice.sources.workspace import materialize

LIST_LENGTH = 300

_SEARCHED_FIELDS = ("business_name", "city", "primary_category")
_PAGE_PROFILE = ("business_name", "location", "primary_category", "address", "is_open")
_PAGE_KPIS = ("total_reviews", "avg_stars", "pos_pct", "neg_pct")


def directory_entries(businesses: DataFrame) -> DataFrame:
    """Format listings for the business selector. ``label`` is null if any of its parts is null."""
    return businesses.select(
        "business_id",
        col("name").alias("business_name"),
        "city",
        "state",
        primary_category(),
        "review_count",
        concat("name", lit(" ("), "city", lit(", "), "state", lit(")")).alias("label"),
    )


def _review_count_order() -> list[Column]:
    return [desc_nulls_last("review_count"), col("business_id")]


def top_businesses(businesses: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top `n` entries by stored review count, with their ``rank``."""
    top_entries = directory_entries(businesses).orderBy(_review_count_order()).limit(n)
    rank = row_number().over(Window.orderBy(_review_count_order()))
    return top_entries.select(rank.alias("rank"), "*")


def _pattern_ngram(pattern: Column) -> Column:
    """Extract a literal that every match contains: a trigram, a unigram or the empty string."""
    trigram, unigram = (
        regexp_substr(pattern, lit(f"[^%_]{{{length}}}")) for length in (3, 1)
    )
    return coalesce(trigram, unigram, lit("")).alias("anchor")


def _text_ngrams(text: Column) -> Column:
    trigrams = regexp_extract_all(text, lit("(?s)(?=(...))."), 1)
    unigrams = regexp_extract_all(text, lit("(?s)."), 0)
    return array_distinct(concat(trigrams, unigrams, lit([""])))


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex that never backtracks into an earlier ``%``."""
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), body, lit(")"))


def searched_text() -> Column:
    """Concatenate the lowercased search fields with ``%``, so no literal matches across fields."""
    return concat_ws("%", *map(lower, _SEARCHED_FIELDS))


def with_regex(patterns: DataFrame) -> DataFrame:
    """Add the ``regex`` of each ``pattern`` that has wildcards, for `pattern_matches`."""
    pattern = col("pattern")
    return patterns.withColumn(
        "regex", when(pattern.rlike("[%_]"), _pattern_to_regex(pattern))
    )


def pattern_matches() -> Column:
    """Check whether the joined ``pattern`` occurs in any of the entry's search fields."""
    pattern = col("pattern")
    in_name, in_city, in_category = (
        when(isnull("regex"), field.contains(pattern)).otherwise(
            regexp_like(field, "regex")
        )
        for field in map(lower, _SEARCHED_FIELDS)
    )
    return in_name | in_city | in_category | (pattern == "")


def match_businesses(entries: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join each distinct lowercased ``pattern`` to the entries containing it in a search field.

    ``%`` matches any sequence of characters and ``_`` any single character. An equi-join on a
    literal n-gram generates candidate pairs, and only those are tested against the full pattern.
    """
    lookup = with_regex(
        patterns.select("pattern", _pattern_ngram(col("pattern")))
    ).distinct()
    entry_ngrams = entries.withColumn("anchor", explode(_text_ngrams(searched_text())))
    candidates = lookup_join(entry_ngrams, lookup, ["anchor"], "business_id", "inner")
    return candidates.filter(pattern_matches()).drop("anchor", "regex")


def normalize_search_terms(terms: DataFrame) -> DataFrame:
    """Return each ``term_id`` with its term as a trimmed, lowercased, non-null ``pattern``."""
    return terms.select(
        "term_id", lower(strip(ifnull("term", lit("")))).alias("pattern")
    )


def top_matches(
    patterns: DataFrame, matches: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the `n` most reviewed matches for each term from `normalize_search_terms`."""
    top = top_n(matches, ["pattern"], _review_count_order(), n)
    return patterns.join(top, "pattern").select(
        "term_id", "rank", *matches.drop("pattern").columns
    )


def search_businesses(
    businesses: DataFrame, terms: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the `n` most reviewed entries per ``term_id`` that match its ``term``, ignoring case.

    A null or blank term matches every entry. Duplicate terms are searched only once.
    """
    patterns = normalize_search_terms(terms)
    entries = directory_entries(spread(businesses))
    return top_matches(patterns, match_businesses(entries, patterns), n)


def count_matches(businesses: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the ``matches`` per ``term_id`` before `search_businesses` applies its limit."""
    patterns = normalize_search_terms(terms)
    entries = directory_entries(spread(businesses))
    counts = match_businesses(entries, patterns).groupBy("pattern").count()
    match_count = zeroifnull("count").alias("matches")
    return patterns.join(counts, "pattern", "left").select("term_id", match_count)


def _selection() -> Column:
    business_id = null_if_empty("business_id")
    name = when(business_id.isNull(), col("business_name"))
    return struct(business_id.alias("id"), name.alias("name")).alias("selection")


def _selected_businesses(prompts: DataFrame, businesses: DataFrame) -> DataFrame:
    selections = prompts.select(_selection()).distinct()
    by_id = selections.select(
        "selection", col("selection.id").alias("business_id")
    ).dropna()
    names = selections.select("selection", "selection.name")
    by_name = lookup_join(businesses, names, ["name"], "business_id", "inner")
    return by_id.union(by_name.select("selection", "business_id"))


def business_profile(prompts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return each prompt's ``selection`` and business profile, which is null if nothing matches.

    Prompts match on ``business_id``, or on exact ``business_name`` if they have no id. For a chain,
    the location with the smallest id is used.
    """
    profile = struct(col("business_id").alias("profile_id"), *profile_columns())
    profiles = (
        _selected_businesses(prompts, businesses)
        .join(businesses, "business_id")
        .groupBy("selection")
        .agg(F.min(profile).alias("first"))
    )
    requests = prompts.select("prompt_id", _selection())
    return requests.join(profiles, "selection", "left").select(
        "prompt_id", "selection", "first.*"
    )


def page_columns() -> list[Column | str]:
    """Return the profile, KPI and list columns of a portal page."""
    return [*_PAGE_PROFILE, *_PAGE_KPIS, *map(or_empty, PAGE_LISTS)]


def selected_pages(
    prompts: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build each prompt's full page: its `business_profile`, KPIs and `PAGE_LISTS`.

    Selecting by name combines all locations. Reviews are pre-aggregated per business before the
    join with selections, so repeatedly selecting a large business causes no row explosion.
    """
    selected = materialize(_selected_businesses(prompts, businesses))
    labeled = label_sentiment(
        prefilter(reviews, selected.select("business_id"), selected.count())
    )
    stats = (
        business_review_stats(labeled)
        .join(selected, "business_id")
        .groupBy("selection")
    )
    lists = page_lists(
        page_list_candidates(labeled).join(selected, "business_id"), "selection"
    )
    pages = (
        business_profile(prompts, businesses)
        .join(stats.agg(*sum_review_stats()), "selection", "left")
        .join(lists, "selection", "left")
    )
    return derive_kpis(pages).select("prompt_id", "profile_id", *page_columns())


def selected_business_dashboard(
    prompts: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the `selected_pages` summary columns: name, address, KPIs, praise and complaints."""
    pages = selected_pages(prompts, businesses, reviews)
    return pages.drop("location", "primary_category", "is_open", "archive_ids")


def listed_pages(
    terms: DataFrame, businesses: DataFrame, reviews: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the `search_businesses` results for each term, joined to their business pages.

    Each page is computed once, even if several terms match it. Review text is never read.
    """
    hit_cols = ["term_id", "rank", "business_id", "label"]
    hits = materialize(search_businesses(businesses, terms, n).select(hit_cols))
    business_ids = hits.select("business_id").distinct()
    num_businesses = business_ids.count()
    labeled = label_sentiment(prefilter(reviews, business_ids, num_businesses))
    dashboards = business_dashboard(
        prefilter(businesses, business_ids, num_businesses), labeled
    )
    pages = dashboards.join(page_lists(labeled), "business_id", "left")
    return lookup_join(hits, pages, ["business_id"], "term_id").select(
        *hit_cols, *page_columns()
    )
