"""DuckDB SQL equivalents of the queries in `townvoice.plans.vectors`."""

from townvoice.plans.documents_sql import (
    ALL_DOCUMENTS,
    DOCUMENT_TYPES,
    GOLD_BUSINESS_DOCUMENTS,
    GOLD_REVIEW_DOCUMENTS,
    tokenize_sql,
)


def inner_product_sql(left: str, right: str) -> str:
    """Return SQL for the inner product of two vectors in double precision."""
    return f"list_dot_product({left}::DOUBLE[], {right}::DOUBLE[])"


def add_word_embedding_sql(source_sql: str, text_col: str = "document_text") -> str:
    """Return SQL that adds the word encoder's ``embedding`` of `text_col` to `source_sql`."""
    return f"""
    WITH texts AS ({source_sql}),
    hashes AS (
        SELECT {text_col}, ('0x' || md5({tokenize_sql(text_col)})[:8])::BIGINT AS h
        FROM (SELECT DISTINCT {text_col} FROM texts)),
    sums AS (
        SELECT {text_col}, h % 384 AS place, sum(1 - 2 * (h // 65536 % 2))::DOUBLE AS total
        FROM hashes GROUP BY ALL HAVING total <> 0),
    sparse AS (
        SELECT {text_col}, map_from_entries(list((place, total))) AS totals,
            sqrt(sum(total * total)) AS norm
        FROM sums GROUP BY ALL)
    SELECT texts.*, [ifnull(totals[i] / norm, 0)::FLOAT FOR i IN range(384)] AS embedding
    FROM texts LEFT JOIN sparse USING ({text_col})"""


BUSINESS_VECTOR_STORE = f"""
    SELECT document_id, business_id, business_name, city, business_rating,
        last_updated::TEXT AS last_updated, embedding
    FROM ({add_word_embedding_sql(GOLD_BUSINESS_DOCUMENTS)})"""

REVIEW_VECTOR_STORE = f"""
    SELECT document_id, business_id, stars, sentiment, review_date::TEXT AS review_date, embedding
    FROM ({add_word_embedding_sql(GOLD_REVIEW_DOCUMENTS)})"""

CAPPED_VECTOR_BUILD = f"""
    SELECT document_type,
        row_number() OVER (PARTITION BY document_type ORDER BY document_id) - 1 AS position,
        document_id, embedding
    FROM ({add_word_embedding_sql(ALL_DOCUMENTS)}) QUALIFY position < 50000"""

CORPUS_SLICE = f"""
    SELECT row_number() OVER (ORDER BY document_id) - 1 AS position, document_id, document_text
    FROM ({GOLD_REVIEW_DOCUMENTS}) QUALIFY position // ((count(*) OVER () + 3) // 4) = 2"""

DELIVERED_VECTORS = f"""
    SELECT *, sqrt({inner_product_sql("embedding", "embedding")}) AS norm FROM (
        SELECT 'doc_biz_' || business_id AS document_id, 'business' AS document_type, business_id,
            embedding
        FROM business_vectors
        UNION ALL
        SELECT 'doc_rev_' || review_id, 'review', business_id, embedding FROM review_vectors)"""

MERGE_VECTOR_STORES = f"""
    SELECT document_id, document_type, business_id, norm,
        [if(norm = 0, x, x / norm)::FLOAT FOR x IN embedding] AS embedding
    FROM ({DELIVERED_VECTORS})"""

_VECTORS_JOINED_WITH_SOURCES = f"""
    SELECT * FROM ({DELIVERED_VECTORS})
    FULL JOIN (
        SELECT DISTINCT document_id, document_type, true AS has_source FROM ({ALL_DOCUMENTS}))
        USING (document_id, document_type)"""

VECTOR_STORE_AUDIT = f"""
    SELECT document_type, count(norm) AS vector_count, count(has_source) AS document_count,
        count(norm) FILTER (has_source) AS matched_count,
        min(len(embedding))::INT AS min_dim, max(len(embedding))::INT AS max_dim,
        min(norm) AS min_norm, max(norm) AS max_norm, count(*) FILTER (norm = 0) AS zero_count,
        count(*) FILTER (abs(norm - 1) > 0.02) AS off_unit_count
    FROM {DOCUMENT_TYPES} LEFT JOIN ({_VECTORS_JOINED_WITH_SOURCES}) USING (document_type)
    GROUP BY ALL"""

VECTOR_STORE_RECONCILE = f"""
    SELECT document_id, document_type,
        CASE WHEN norm IS NULL THEN 'missing_vector' WHEN has_source IS NULL THEN 'orphan_vector'
            WHEN norm = 0 THEN 'zero_vector' WHEN abs(norm - 1) > 0.02 THEN 'not_unit'
        END AS problem
    FROM ({_VECTORS_JOINED_WITH_SOURCES}) WHERE problem IS NOT NULL"""
