"""DuckDB reference queries for `townvoice.plans.search`.

These queries score every request against every vector by brute force. They are for testing on
small tables and never run on Spark.
"""

from townvoice.plans.documents_sql import (
    ALL_DOCUMENTS,
    DISTINCT_REVIEWS,
    DOCUMENT_TYPES,
    REVIEW_CHUNKS,
    tokenize_sql,
)
from townvoice.plans.vectors_sql import (
    DELIVERED_VECTORS,
    inner_product_sql,
    add_word_embedding_sql,
)

_SCORE = inner_product_sql("q.embedding", "v.embedding")
_ROUNDED_SCORE = f"round({_SCORE}, 6)"

_DOCUMENTS = f"""
    SELECT DISTINCT document_id, document_type, business_id, business_name, city, state,
        primary_category, rating, price_range, sentiment, review_date, document_text
    FROM ({ALL_DOCUMENTS})"""

_RATING_SENTIMENT_PREDICATE = """(q.min_stars IS NULL OR d.rating >= q.min_stars)
    AND (q.sentiment IS NULL OR d.document_type = 'business' OR d.sentiment = q.sentiment)"""
_FILTER_PREDICATE = f"""{_RATING_SENTIMENT_PREDICATE} AND (q.city IS NULL OR lower(d.city) = q.city)
    AND (q.business_id IS NULL OR d.document_type = 'business' OR d.business_id = q.business_id)"""


def _normalize_requests_sql(requests: str = "FROM search_requests") -> str:
    return f"""
    SELECT query_id, embedding, ifnull(doc_type, 'all') AS doc_type, ifnull(top_k, 5)::BIGINT AS k,
        nullif(lower(city), '') AS city, nullif(min_stars, 0) AS min_stars,
        nullif(lower(sentiment), '') AS sentiment, nullif(business_id, '') AS business_id
    FROM (({requests}) UNION ALL BY NAME (FROM search_requests LIMIT 0))"""


def build_hits_sql(
    requests: str,
    vectors: str = DELIVERED_VECTORS,
    documents: str = _DOCUMENTS,
    score: str = _SCORE,
    overfetch: str = "if(document_type = 'business', 3, if(q.business_id IS NULL, 10, 500))",
) -> str:
    """Return SQL that runs the standard search for a relation of requests."""
    return f"""
    WITH q AS ({_normalize_requests_sql(requests)}), d AS ({documents}), v AS ({vectors}),
    fetched AS (
        SELECT query_id, document_id, {score} AS score
        FROM q JOIN v ON doc_type IN ('all', document_type)
        QUALIFY row_number() OVER (
            PARTITION BY query_id, document_type ORDER BY score DESC, document_id)
            <= k * {overfetch}),
    passing AS (
        SELECT query_id, document_id, score, false AS backfilled
        FROM fetched JOIN q USING (query_id) JOIN d USING (document_id) WHERE {_FILTER_PREDICATE}),
    others AS (
        SELECT query_id, document_id, k
        FROM q JOIN d ON d.business_id = q.business_id AND document_type = 'review'
        WHERE doc_type IN ('all', 'review') AND {_RATING_SENTIMENT_PREDICATE}
            AND document_id IN (SELECT document_id FROM v)),
    backfill AS (
        SELECT query_id, document_id, 0.5, true
        FROM others ANTI JOIN passing USING (query_id, document_id)
        LEFT JOIN (SELECT query_id, count(*) AS found FROM passing GROUP BY ALL) USING (query_id)
        QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY document_id)
            <= k - ifnull(found, 0))
    SELECT query_id, row_number() OVER (
            PARTITION BY query_id
            ORDER BY score DESC, document_type, backfilled, document_id)::INT AS rank,
        score, backfilled, d.*
    FROM (FROM passing UNION ALL FROM backfill) JOIN q USING (query_id) JOIN d USING (document_id)
    QUALIFY rank <= k"""


def build_text_hits_sql(requests: str) -> str:
    """Return search SQL for requests that have query text but no embedding."""
    embedded_requests = add_word_embedding_sql(requests, "question")
    return build_hits_sql(
        embedded_requests, add_word_embedding_sql(_DOCUMENTS), score=_ROUNDED_SCORE
    )


def excerpt(max_chars: int, newline: str = " ") -> str:
    """Return SQL that truncates ``document_text`` to a single-line excerpt."""
    return f"left(replace(document_text, chr(10), '{newline}'), {max_chars}) || '...'"


SEMANTIC_SEARCH = build_hits_sql("FROM search_requests")
STORED_SEMANTIC_SEARCH = SEMANTIC_SEARCH

TEXT_SEARCH = f"""
    SELECT query_id, rank, score, backfilled, document_id, document_type, business_name,
        {excerpt(200, " | ")} AS excerpt
    FROM ({build_text_hits_sql("SELECT * EXCLUDE embedding FROM search_requests")})"""

_COMPACT_HITS = build_hits_sql(
    """SELECT query_id, embedding, doc_type, city, min_stars, ifnull(top_k, 3) AS top_k
    FROM search_requests""",
    documents=f"SELECT * REPLACE (ifnull(rating, 0) AS rating) FROM ({_DOCUMENTS})",
    overfetch="5",
)
COMPACT_SEARCH = f"""
    SELECT query_id, rank, score, document_id, document_type AS type, business_name AS name, city,
        rating, {excerpt(180)} AS excerpt
    FROM ({_COMPACT_HITS})"""

_BUSINESS_VECTORS = f"FROM ({DELIVERED_VECTORS}) WHERE document_type = 'business'"
SEARCH_WITH_MISSING_CORPUS = f"""
    SELECT query_id, rank, score, document_id, business_name
    FROM ({build_hits_sql("FROM search_requests", _BUSINESS_VECTORS)})"""

_REVIEW_VECTORS = f"FROM ({DELIVERED_VECTORS}) WHERE document_type = 'review'"
RETRIEVE_REVIEWS = f"""
    SELECT * EXCLUDE price_range FROM ({build_hits_sql("FROM search_requests", _REVIEW_VECTORS)})"""

_REVIEW_RANK = (
    "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, review_id)::INT"
)
_REVIEW_SCORES = f"""
    SELECT query_id, review_id, {_SCORE} AS score FROM search_requests q, review_vectors v"""
RANKED_REVIEWS = f"""
    SELECT query_id, {_REVIEW_RANK} AS rank, review_id, score FROM ({_REVIEW_SCORES})"""
NEAREST_REVIEWS = f"SELECT * FROM ({RANKED_REVIEWS}) WHERE rank <= 50"
PRUNED_NEAREST_REVIEWS = NEAREST_REVIEWS

_FILTERED_DOCUMENTS = f"""
    SELECT query_id, document_id, document_type
    FROM ({_normalize_requests_sql()}) q JOIN ({_DOCUMENTS}) d ON doc_type IN ('all', document_type)
    WHERE {_FILTER_PREDICATE}"""

REQUEST_FILTER_COUNTS = f"""
    SELECT query_id, count(*) FILTER (document_type = 'business') AS business_count,
        count(*) FILTER (document_type = 'review') AS review_count
    FROM search_requests LEFT JOIN ({_FILTERED_DOCUMENTS}) USING (query_id) GROUP BY ALL"""

REQUEST_FILTER_BREAKDOWN = f"""
    WITH active AS (
        SELECT *, unnest([if(city IS NULL, NULL, 'city'), if(min_stars IS NULL, NULL, 'min_stars'),
            if(sentiment IS NULL OR document_type = 'business', NULL, 'sentiment'),
            if(business_id IS NULL OR document_type = 'business', NULL, 'business_id')]) AS name
        FROM ({_normalize_requests_sql()}) JOIN {DOCUMENT_TYPES} ON doc_type IN ('all', document_type))
    SELECT document_type, query_id, name AS "filter", count(*) FILTER (CASE name
            WHEN 'city' THEN lower(d.city) = q.city WHEN 'min_stars' THEN rating >= min_stars
            WHEN 'sentiment' THEN d.sentiment = q.sentiment ELSE d.business_id = q.business_id
        END) AS admitted
    FROM active q LEFT JOIN ({_DOCUMENTS}) d USING (document_type)
    WHERE name IS NOT NULL GROUP BY ALL"""

RANKED_FILTERED_DOCUMENTS = f"""
    SELECT query_id, k, {_SCORE} AS score, document_id, document_type, row_number() OVER (
        PARTITION BY query_id ORDER BY score DESC, document_type, document_id)::INT AS rank
    FROM ({_FILTERED_DOCUMENTS}) JOIN ({_normalize_requests_sql()}) q USING (query_id)
    JOIN ({DELIVERED_VECTORS}) v USING (document_id, document_type)"""

PREFILTERED_SEARCH = f"""
    SELECT query_id, rank, score, document_id, document_type
    FROM ({RANKED_FILTERED_DOCUMENTS}) WHERE rank <= k"""

STORED_PREFILTERED_SEARCH = f"""
    SELECT query_id, rank, score, false AS backfilled, d.*
    FROM ({PREFILTERED_SEARCH}) JOIN ({_DOCUMENTS}) d USING (document_id, document_type)"""

POSTFILTER_RECALL = f"""
    SELECT query_id, count(exact) AS exact_hits, count(backfilled) AS returned_hits,
        count(*) FILTER (backfilled) AS backfilled_hits,
        count(backfilled) FILTER (exact) AS shared_hits,
        shared_hits / nullif(exact_hits, 0) AS recall
    FROM search_requests LEFT JOIN (
        FROM (SELECT query_id, document_id, true AS exact FROM ({PREFILTERED_SEARCH}))
        FULL JOIN (SELECT query_id, document_id, backfilled FROM ({SEMANTIC_SEARCH}))
            USING (query_id, document_id)) USING (query_id)
    GROUP BY query_id"""

WIDENING_SEARCH = f"""
    WITH q AS (FROM ({_normalize_requests_sql()}) WHERE k >= 1),
    survivors AS (
        SELECT query_id, rank, review_id
        FROM ({RANKED_REVIEWS}) JOIN q USING (query_id)
        JOIN ({_DOCUMENTS}) d ON document_id = 'doc_rev_' || review_id
        WHERE {_FILTER_PREDICATE} QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY rank) <= k),
    attempts AS (
        SELECT query_id, k, n, total, least(10 * k * 2 ** (n - 1), total)::BIGINT AS fetched
        FROM q, range(1, 40) AS numbers(n), (SELECT count(*) AS total FROM review_vectors))
    SELECT query_id, min(n)::INT AS rounds, min(fetched) AS fetched,
        ifnull((SELECT list(review_id ORDER BY rank) FROM survivors s
            WHERE s.query_id = a.query_id), []) AS review_ids
    FROM attempts a
    WHERE fetched = total OR k = (
        SELECT count(*) FROM survivors s WHERE s.query_id = a.query_id AND rank <= fetched)
    GROUP BY query_id"""

RECOMMENDED_BUSINESSES = f"""
    WITH evidence AS (
        SELECT query_id, r.business_id, name, review_id, score, {_REVIEW_RANK} AS place
        FROM ({_REVIEW_SCORES}) JOIN ({_normalize_requests_sql()}) q USING (query_id)
        JOIN ({DISTINCT_REVIEWS}) r USING (review_id)
        JOIN businesses b ON b.business_id = r.business_id
        WHERE r.stars >= 4 AND is_open = 1 AND (q.city IS NULL OR lower(b.city) = q.city)
        QUALIFY place <= 100),
    supported AS (
        SELECT query_id, business_id, name AS business_name, count(*) AS support,
            sum(score) AS score, arg_min(review_id, place) AS best_review_id
        FROM evidence GROUP BY ALL)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, business_id)::INT AS rank,
        * EXCLUDE query_id
    FROM supported QUALIFY rank <= 5"""

CHUNK_SEARCH = f"""
    WITH best_chunks AS (
        SELECT query_id, document_id, chunk_number, {_ROUNDED_SCORE} AS score, chunk_text
        FROM ({add_word_embedding_sql("SELECT query_id, question FROM search_requests", "question")}) q,
            ({add_word_embedding_sql(REVIEW_CHUNKS, "chunk_text")}) v
        QUALIFY row_number() OVER (
            PARTITION BY query_id, document_id ORDER BY score DESC, chunk_number) = 1)
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, document_id)::INT AS rank,
        * EXCLUDE query_id
    FROM best_chunks QUALIFY rank <= 5"""

KEYWORD_SEARCH = f"""
    WITH occurrences AS (SELECT review_id, {tokenize_sql("text")} AS word FROM ({DISTINCT_REVIEWS})),
    postings AS (
        SELECT review_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df,
            sum(count(*)) OVER (PARTITION BY review_id) AS size
        FROM occurrences GROUP BY review_id, word),
    totals AS (
        SELECT count(DISTINCT review_id) AS n, (SELECT count(*) FROM occurrences) / n AS mean_size
        FROM reviews),
    scores AS (
        SELECT query_id, review_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
            / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))), 6) AS score
        FROM (SELECT DISTINCT query_id, {tokenize_sql("question")} AS word FROM search_requests)
        JOIN postings USING (word), totals
        GROUP BY ALL)
    SELECT query_id, {_REVIEW_RANK} AS rank, review_id, score
    FROM scores QUALIFY rank <= 50"""

HYBRID_SEARCH = f"""
    WITH by_vector AS ({NEAREST_REVIEWS}), by_keyword AS ({KEYWORD_SEARCH}),
    fused AS (
        SELECT query_id, review_id, v.rank AS vector_rank, w.rank AS keyword_rank,
            round(ifnull(1 / (60 + v.rank), 0) + ifnull(1 / (60 + w.rank), 0), 9) AS score
        FROM by_vector v FULL JOIN by_keyword w USING (query_id, review_id))
    SELECT query_id, {_REVIEW_RANK} AS rank, * EXCLUDE query_id
    FROM fused SEMI JOIN reviews USING (review_id) QUALIFY rank <= 10"""
