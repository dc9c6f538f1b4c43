"""Batch equivalents of the `townvoice.plans.streams` output tables, in DuckDB SQL."""

from townvoice.plans.answers_sql import CHAT_QUESTIONS
from townvoice.plans.changes_sql import (
    CHANGED_REVIEWS,
    UPDATED_BUSINESS_DASHBOARD,
    UPDATED_BUSINESS_SEARCH,
    UPDATED_PAGE_LISTS,
)
from townvoice.plans.dashboard_sql import KPI_AGGREGATES, NEWEST_FIRST
from townvoice.plans.documents_sql import DISTINCT_REVIEWS, GOLD_REVIEW_DOCUMENTS
from townvoice.plans.search_sql import SEMANTIC_SEARCH
from townvoice.plans.vectors_sql import REVIEW_VECTOR_STORE, inner_product_sql

STREAM_REVIEW_DOCUMENTS = f"""
    SELECT DISTINCT * EXCLUDE (user_id, document_type, last_updated)
    FROM ({GOLD_REVIEW_DOCUMENTS})"""

STREAM_REVIEW_VECTORS = f"""
    SELECT DISTINCT document_id, business_id, sentiment, embedding FROM ({REVIEW_VECTOR_STORE})"""

STREAM_REVIEW_CHANGES = CHANGED_REVIEWS

STREAM_BUSINESS_KPIS = f"""
    SELECT business_id, {KPI_AGGREGATES}, max(date) AS latest_date
    FROM ({DISTINCT_REVIEWS}) r WHERE business_id IS NOT NULL GROUP BY business_id"""

STREAM_RECENT_FEEDBACK = f"""
    SELECT business_id, sentiment,
        row_number() OVER (PARTITION BY business_id, sentiment {NEWEST_FIRST})::INT AS rank,
        review_id, stars, review_date
    FROM ({STREAM_REVIEW_DOCUMENTS})
    WHERE business_id IS NOT NULL AND sentiment <> 'neutral' QUALIFY rank <= 6"""

STREAM_COMPLAINT_ALERTS = f"""
    SELECT business_id, date_trunc('week', date)::DATE AS week_start, count(*) AS total_reviews,
        count(*) FILTER (sentiment = 'negative') AS neg_cnt,
        100 * neg_cnt / total_reviews AS neg_pct
    FROM ({DISTINCT_REVIEWS}) WHERE business_id IS NOT NULL AND date IS NOT NULL
    GROUP BY business_id, week_start HAVING neg_cnt >= 3 AND neg_pct >= 50"""

STREAM_OWNER_PAGES = f"""
    SELECT page.* EXCLUDE filled_stars, ifnull(praise, []) AS praise_ids,
        ifnull(complaints, []) AS complaint_ids, ifnull(archive, []) AS archive_ids,
        ifnull(terms, []) AS term_ids
    FROM ({UPDATED_BUSINESS_DASHBOARD}) page LEFT JOIN ({UPDATED_PAGE_LISTS}) USING (business_id)
    LEFT JOIN (
        SELECT business_id, list(term_id ORDER BY term_id) AS terms
        FROM ({UPDATED_BUSINESS_SEARCH}) GROUP BY business_id) USING (business_id)"""

STREAM_CHAT_QUESTIONS = (
    f"SELECT conv_id, turn, previous_turn, question FROM ({CHAT_QUESTIONS})"
)

STREAM_SEARCH_REQUESTS = f"""
    SELECT query_id, count(rank)::INT AS hit_count,
        ifnull(list(document_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS source_ids,
        arg_min(score, rank) AS top_score
    FROM search_requests LEFT JOIN ({SEMANTIC_SEARCH}) USING (query_id) GROUP BY query_id"""

STREAM_SAVED_SEARCH_MATCHES = f"""
    SELECT query_id, review_id, v.business_id,
        {inner_product_sql("q.embedding", "v.embedding")} AS score
    FROM search_requests q, review_vectors v
    WHERE if(q.business_id <> '', score >= 0.5 AND v.business_id = q.business_id, score >= 0.75)"""
