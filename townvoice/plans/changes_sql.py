"""DuckDB SQL equivalents of the plans in `townvoice.plans.changes`, computed as full rebuilds."""

from townvoice.plans.answers_sql import ANSWER_QUESTIONS_EVIDENCE
from townvoice.plans.dashboard_sql import (
    BUSINESS_DASHBOARD,
    BUSINESS_SEARCH,
    NEWEST_FIRST,
)
from townvoice.plans.documents_sql import (
    ALL_DOCUMENTS,
    GOLD_REVIEW_DOCUMENTS,
    build_business_documents_sql,
    build_review_documents_sql,
)
from townvoice.plans.search_sql import excerpt, build_text_hits_sql
from townvoice.plans.vectors_sql import add_word_embedding_sql


def _build_apply_changes_sql(
    base_table: str, changes_table: str, id_column: str
) -> str:
    return f"""
    WITH winners AS (
        SELECT * FROM {changes_table} WHERE {id_column} IS NOT NULL AND op IN ('upsert', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY {id_column} ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT DISTINCT * FROM {base_table} ANTI JOIN winners USING ({id_column})
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, op) FROM winners WHERE op = 'upsert'"""


CHANGED_BUSINESSES = _build_apply_changes_sql(
    "businesses", "business_changes", "business_id"
)
CHANGED_REVIEWS = _build_apply_changes_sql("reviews", "review_changes", "review_id")

BUSINESS_DOCUMENTS_UPSERT = f"""
    WITH changed AS ({CHANGED_BUSINESSES})
    SELECT business_id, business_name, d.city, d.state, primary_category, business_rating,
        d.is_open, document_text, change_id
    FROM ({build_business_documents_sql("changed")}) d JOIN changed USING (business_id)"""

REVIEW_DOCUMENTS_UPSERT = f"""
    WITH changed AS ({CHANGED_REVIEWS})
    SELECT review_id, document_id, d.business_id, business_name, review_date, d.stars, sentiment,
        review_length, document_text, change_id
    FROM ({build_review_documents_sql("changed")}) d JOIN changed USING (review_id)"""

LISTING_CHANGE_FANOUT = f"""
    SELECT DISTINCT review_id, n.business_id, o.business_name AS old_business_name,
        n.business_name, n.city, n.state, n.primary_category, n.document_text
    FROM ({GOLD_REVIEW_DOCUMENTS}) o
    JOIN ({build_review_documents_sql("(SELECT DISTINCT * FROM reviews)", f"({CHANGED_BUSINESSES})")}) n
        USING (review_id)
    WHERE [o.business_name, o.city, o.state, o.primary_category]
        IS DISTINCT FROM [n.business_name, n.city, n.state, n.primary_category]"""

GOLD_LAYER_UPDATE = build_review_documents_sql(
    f"({CHANGED_REVIEWS})", f"({CHANGED_BUSINESSES})"
)

_UPDATED_TABLES_PREFIX = f"""
    WITH changed_businesses AS ({CHANGED_BUSINESSES}), changed_reviews AS ({CHANGED_REVIEWS})
    FROM (WITH businesses AS (FROM changed_businesses), reviews AS (FROM changed_reviews) FROM"""

UPDATED_BUSINESS_DASHBOARD = f"{_UPDATED_TABLES_PREFIX} ({BUSINESS_DASHBOARD}))"
UPDATED_BUSINESS_SEARCH = f"{_UPDATED_TABLES_PREFIX} ({BUSINESS_SEARCH}))"

UPDATED_PAGE_LISTS = f"""
    SELECT business_id,
        (list(review_id {NEWEST_FIRST}) FILTER (sentiment = 'positive'))[:6] AS praise,
        (list(review_id {NEWEST_FIRST}) FILTER (sentiment = 'negative'))[:6] AS complaints,
        list(review_id {NEWEST_FIRST})[:100] AS archive
    FROM ({GOLD_LAYER_UPDATE}) GROUP BY business_id"""

GOLD_OWNER_PORTAL = f"""
    SELECT term_id, rank, business_id, label, page.business_name, location, page.primary_category,
        address, is_open, total_reviews, avg_stars, pos_pct, neg_pct,
        ifnull(praise, []) AS praise_ids, ifnull(complaints, []) AS complaint_ids,
        ifnull(archive, []) AS archive_ids
    FROM ({UPDATED_BUSINESS_SEARCH}) JOIN ({UPDATED_BUSINESS_DASHBOARD}) page USING (business_id)
    LEFT JOIN ({UPDATED_PAGE_LISTS}) USING (business_id)"""

_CHANGED_TEXTS = f"""
    SELECT DISTINCT document_id, n.document_text,
        CASE WHEN o.document_text IS NULL THEN 'insert' WHEN n.document_text IS NULL THEN 'delete'
            ELSE 'update' END AS action
    FROM ({GOLD_REVIEW_DOCUMENTS}) o FULL JOIN ({REVIEW_DOCUMENTS_UPSERT}) n USING (document_id)
    WHERE o.document_text IS DISTINCT FROM n.document_text"""

VECTOR_STORE_REFRESH = f"""
    SELECT document_id, action, if(action = 'delete', NULL, embedding) AS embedding
    FROM ({add_word_embedding_sql(_CHANGED_TEXTS)})"""

_TEXT_HITS = build_text_hits_sql("SELECT * EXCLUDE embedding FROM search_requests")

REFRESHED_STORE_SEARCH = f"""
    SELECT query_id, rank, score, backfilled, document_id, document_type, business_name, city,
        state, primary_category, rating, price_range, sentiment, {excerpt(200, " | ")} AS excerpt,
        document_text IS DISTINCT FROM old_text AS reencoded
    FROM ({_UPDATED_TABLES_PREFIX} ({_TEXT_HITS})))
    LEFT JOIN (SELECT DISTINCT document_id, document_text AS old_text FROM ({ALL_DOCUMENTS}))
        USING (document_id)"""

# Omits the old and new answers because their text depends on the generator.
ANSWER_REFRESH_EVIDENCE = f"""
    SELECT query_id, n.source_ids,
        [id FOR id IN o.source_ids IF NOT list_contains(n.source_ids, id)] AS dropped_ids,
        n.context, n.context <> o.context AS regenerated
    FROM ({_UPDATED_TABLES_PREFIX} ({ANSWER_QUESTIONS_EVIDENCE}))) n
    JOIN ({ANSWER_QUESTIONS_EVIDENCE}) o USING (query_id)"""
