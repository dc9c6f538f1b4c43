"""DuckDB SQL equivalents of the plans in `townvoice.plans.dashboard`."""

from townvoice.plans.documents_sql import (
    DISTINCT_REVIEWS,
    GOLD_REVIEW_DOCUMENTS,
    LABELLED_REVIEWS,
    PRIMARY_CATEGORY,
    NORMALIZED_CITY,
    strip_whitespace_sql,
)

NEWEST_FIRST = "ORDER BY review_date DESC NULLS LAST, review_id"

_POSITIVE_COUNT = "count(*) FILTER (sentiment = 'positive')"
_NEGATIVE_COUNT = "count(*) FILTER (sentiment = 'negative')"
_SENTIMENT_PERCENTAGES = f"""100 * {_POSITIVE_COUNT} / greatest(count(review_id), 1) AS pos_pct,
    100 * {_NEGATIVE_COUNT} / greatest(count(review_id), 1) AS neg_pct"""
KPI_AGGREGATES = f"""count(review_id) AS total_reviews, ifnull(avg(r.stars), 0) AS avg_stars,
    {_POSITIVE_COUNT} AS pos_cnt, count(*) FILTER (sentiment = 'neutral') AS neu_cnt,
    {_NEGATIVE_COUNT} AS neg_cnt, {_SENTIMENT_PERCENTAGES}"""

_SELECTOR_ENTRIES = f"""
    SELECT business_id, name AS business_name, city, state, {PRIMARY_CATEGORY} AS primary_category,
        review_count, name || ' (' || city || ', ' || state || ')' AS label
    FROM businesses"""
_MOST_REVIEWED_FIRST = "ORDER BY review_count DESC NULLS LAST, business_id"

TOP_BUSINESSES = f"""
    SELECT row_number() OVER ({_MOST_REVIEWED_FIRST})::INT AS rank, *
    FROM ({_SELECTOR_ENTRIES}) QUALIFY rank <= 300"""

_TERM_MATCHES = f"""
    SELECT term_id, e.*
    FROM (SELECT term_id, concat('%', lower({strip_whitespace_sql("term")}), '%') AS pattern FROM lookup_terms)
    JOIN ({_SELECTOR_ENTRIES}) e ON pattern = '%%' OR lower(business_name) LIKE pattern
        OR lower(city) LIKE pattern OR lower(primary_category) LIKE pattern"""

BUSINESS_SEARCH = f"""
    SELECT term_id, row_number() OVER (PARTITION BY term_id {_MOST_REVIEWED_FIRST})::INT AS rank,
        * EXCLUDE term_id
    FROM ({_TERM_MATCHES}) QUALIFY rank <= 300"""

BUSINESS_MATCH_COUNTS = f"""
    SELECT term_id, count(business_id) AS matches
    FROM lookup_terms LEFT JOIN ({_TERM_MATCHES}) USING (term_id) GROUP BY term_id"""

BUSINESS_KPIS = f"""
    SELECT business_id, {KPI_AGGREGATES}
    FROM ({LABELLED_REVIEWS}) r WHERE business_id IS NOT NULL GROUP BY business_id"""

BUSINESS_DASHBOARD = f"""
    SELECT *, round_even(avg_stars, 0)::INT AS filled_stars FROM (
        SELECT business_id, name AS business_name, city || ', ' || state AS location,
            {PRIMARY_CATEGORY} AS primary_category, address, (is_open = 1) IS TRUE AS is_open,
            {KPI_AGGREGATES}
        FROM businesses LEFT JOIN ({LABELLED_REVIEWS}) r USING (business_id) GROUP BY ALL)"""

SELECTED_BUSINESS_DASHBOARD = f"""
    WITH chosen AS (
        SELECT prompt_id, business_id FROM owner_prompts WHERE business_id <> ''
        UNION ALL
        SELECT prompt_id, b.business_id FROM owner_prompts p JOIN businesses b
        ON name = business_name AND ifnull(p.business_id, '') = ''),
    profiles AS (
        SELECT prompt_id, business_id AS profile_id, name, address
        FROM chosen JOIN businesses USING (business_id)
        QUALIFY row_number() OVER (PARTITION BY prompt_id ORDER BY business_id) = 1),
    r AS (FROM chosen JOIN ({GOLD_REVIEW_DOCUMENTS}) USING (business_id))
    SELECT prompt_id, profile_id, name AS business_name, address, count(review_id) AS total_reviews,
        ifnull(avg(stars), 0) AS avg_stars, {_SENTIMENT_PERCENTAGES},
        ifnull(list(review_id {NEWEST_FIRST}) FILTER (sentiment = 'positive'), [])[:6]
            AS praise_ids,
        ifnull(list(review_id {NEWEST_FIRST}) FILTER (sentiment = 'negative'), [])[:6]
            AS complaint_ids
    FROM owner_prompts LEFT JOIN profiles USING (prompt_id) LEFT JOIN r USING (prompt_id)
    GROUP BY prompt_id, profile_id, name, address"""


def _build_praise_and_complaints_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key},
        row_number() OVER (PARTITION BY {group_key} ORDER BY sentiment DESC, rank)::INT AS position,
        sentiment, rank, review_id, stars, review_date, document_text
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {group_key}, sentiment {NEWEST_FIRST})::INT AS rank
        FROM ({GOLD_REVIEW_DOCUMENTS}))
    WHERE {group_key} IS NOT NULL AND sentiment <> 'neutral' AND rank <= 6"""


def _build_latest_reviews_sql(group_key: str, limit: int, *extra_columns: str) -> str:
    return f"""
    SELECT {group_key}, row_number() OVER (PARTITION BY {group_key} {NEWEST_FIRST})::INT AS rank,
        {", ".join([*extra_columns, "stars"])}, sentiment, review_date, document_text
    FROM ({GOLD_REVIEW_DOCUMENTS}) WHERE {group_key} IS NOT NULL QUALIFY rank <= {limit}"""


RECENT_PRAISE_AND_COMPLAINTS = _build_praise_and_complaints_sql("business_id")
CHAIN_PRAISE_AND_COMPLAINTS = _build_praise_and_complaints_sql("business_name")
FEEDBACK_LOG = _build_latest_reviews_sql("business_id", 100, "review_id")
CHAIN_FEEDBACK_LOG = _build_latest_reviews_sql("business_name", 100, "review_id")
LATEST_REVIEWS = _build_latest_reviews_sql("business_id", 3)
CHAIN_LATEST_REVIEWS = _build_latest_reviews_sql("business_name", 3, "business_id")

CHAIN_KPIS = f"""
    SELECT name AS business_name, count(DISTINCT business_id) AS locations, {KPI_AGGREGATES}
    FROM businesses JOIN ({LABELLED_REVIEWS}) r USING (business_id)
    WHERE name IS NOT NULL GROUP BY name"""

CATEGORY_KPIS = f"""
    SELECT category, count(DISTINCT business_id) AS business_count,
        count(DISTINCT business_id) FILTER (is_open = 1) AS open_count,
        count(review_id) AS total_reviews, avg(stars) AS avg_stars, {_SENTIMENT_PERCENTAGES}
    FROM (
        SELECT DISTINCT business_id, is_open,
            trim(unnest(string_split(categories, ',')), ' ') AS category
        FROM businesses)
    LEFT JOIN ({DISTINCT_REVIEWS}) USING (business_id) WHERE category <> '' GROUP BY category"""

MARKET_SENTIMENT_ROLLUP = f"""
    WITH located AS (
        SELECT r.*, ifnull(nullif(state, ''), '(unknown)') AS state,
            ifnull({NORMALIZED_CITY}, '(unknown)') AS city, unnest(['city', 'state', 'all']) AS level
        FROM ({DISTINCT_REVIEWS}) r LEFT JOIN businesses USING (business_id))
    SELECT level, if(level = 'all', '(all)', state) AS state,
        if(level = 'city', city, '(all)') AS city, count(*) AS total_reviews,
        count(DISTINCT business_id) AS business_count, avg(stars) AS avg_stars, {_SENTIMENT_PERCENTAGES}
    FROM located GROUP BY 1, 2, 3"""

MONTHLY_SENTIMENT_TREND = f"""
    SELECT DISTINCT business_id, month, count(*) OVER this_month AS total_reviews,
        {_POSITIVE_COUNT} OVER this_month AS pos_cnt, {_NEGATIVE_COUNT} OVER this_month AS neg_cnt,
        avg(stars) OVER this_month AS avg_stars,
        avg(stars) OVER (so_far RANGE INTERVAL 11 MONTHS PRECEDING) AS trailing_avg_stars,
        avg(stars) OVER so_far AS running_avg_stars
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM ({DISTINCT_REVIEWS}))
    WHERE business_id IS NOT NULL AND date IS NOT NULL
    WINDOW this_month AS (PARTITION BY business_id, month),
        so_far AS (PARTITION BY business_id ORDER BY month)"""

PEER_BENCHMARK = f"""
    SELECT business_id, primary_category, avg_stars, count(*) OVER peers AS peer_count,
        avg(avg_stars) OVER peers AS peer_avg_stars,
        rank() OVER (peers ORDER BY avg_stars DESC)::INT AS peer_rank
    FROM (
        SELECT business_id, state, {NORMALIZED_CITY} AS town, {PRIMARY_CATEGORY} AS primary_category,
            avg(r.stars) AS avg_stars
        FROM businesses JOIN ({DISTINCT_REVIEWS}) r USING (business_id)
        GROUP BY ALL HAVING count(r.stars) >= 5)
    WHERE state <> '' AND town <> '' AND primary_category <> ''
    WINDOW peers AS (PARTITION BY state, town, primary_category)"""

REVIEW_COVERAGE = """
    SELECT *, 100 * reviewed_businesses / nullif(business_count, 0) AS reviewed_pct,
        review_count / nullif(business_count, 0) AS reviews_per_business
    FROM (SELECT
        (SELECT count(*) FROM businesses) AS business_count,
        (SELECT count(*) FROM reviews) AS review_count,
        (SELECT count(*) FROM reviews ANTI JOIN businesses USING (business_id)) AS orphan_reviews,
        (SELECT count(*) FROM businesses SEMI JOIN reviews USING (business_id))
            AS reviewed_businesses)"""

LISTING_RATING_DRIFT = f"""
    SELECT business_id, review_count AS stored_count, count(review_id) AS actual_count,
        actual_count - stored_count AS count_gap, b.stars AS stored_stars,
        avg(r.stars) AS actual_stars, actual_stars - stored_stars AS rating_gap,
        (abs(rating_gap) > 0.25 OR (stored_stars IS NULL AND actual_stars IS NOT NULL)) IS TRUE
            AS rating_stale
    FROM businesses b LEFT JOIN ({DISTINCT_REVIEWS}) r USING (business_id)
    GROUP BY business_id, review_count, b.stars"""
