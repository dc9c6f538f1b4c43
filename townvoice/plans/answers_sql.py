"""DuckDB SQL equivalents of the plans in `townvoice.plans.answers`.

The ``*_EVIDENCE`` queries omit the ``answer`` column because its text depends on the generator.
"""

from townvoice.operators.context import SYSTEM_MESSAGE
from townvoice.plans.documents_sql import format_number_sql, strip_whitespace_sql
from townvoice.plans.search_sql import (
    SEMANTIC_SEARCH,
    excerpt,
    build_hits_sql,
    build_text_hits_sql,
)

_CAPITALIZED_SENTIMENT = "upper(sentiment[1]) || sentiment[2:]"


def _build_contexts_sql(requests_sql: str, hits_sql: str) -> str:
    return rf"""
    WITH parts AS (
        SELECT *, row_number() OVER (PARTITION BY query_id, document_type ORDER BY rank) AS i,
            ifnull(business_name, 'Unknown Business') AS name,
            concat_ws(', ', nullif(city, ''), nullif(state, '')) AS place,
            ifnull({format_number_sql("rating")}, 'N/A') AS stars, {strip_whitespace_sql("document_text")} AS text
        FROM ({hits_sql})),
    blocks AS (
        SELECT *, if(document_type = 'review',
            printf(e'REVIEW %d\nBusiness: %s\nCity: %s\nRating: %s/5\nSentiment: %s\nDate: %s',
                i, name, place, stars, {_CAPITALIZED_SENTIMENT}, ifnull(review_date::TEXT, 'N/A'))
                || e'\n\nReview:\n',
            printf(e'BUSINESS PROFILE %d\nName: %s\nCategory: %s\nLocation: %s\nRating: %s/5',
                i, name, ifnull(primary_category, 'N/A'), place, stars)
                || e'\nPrice Range: ' || ifnull(price_range, 'N/A') || e'\n\nDescription:\n')
            || text AS block
        FROM parts),
    joined AS (
        SELECT query_id, list(document_id ORDER BY rank) AS ids,
            list({excerpt(240)} ORDER BY rank)[:4] AS quotes,
            string_agg(block, e'\n\n{"─" * 60}\n\n' ORDER BY rank) AS blocks
        FROM blocks GROUP BY ALL)
    SELECT asked.*, ifnull(ids, []) AS source_ids, ifnull(quotes, []) AS evidence,
        ifnull(blocks, 'No relevant directory information was found for this query.') AS context
    FROM ({requests_sql}) asked LEFT JOIN joined USING (query_id)"""


def _build_text_contexts_sql(requests_sql: str) -> str:
    return _build_contexts_sql(requests_sql, build_text_hits_sql(requests_sql))


_CONTEXTS = _build_contexts_sql("FROM search_requests", SEMANTIC_SEARCH)

ANSWER_CONTEXTS = f"SELECT query_id, context FROM ({_CONTEXTS})"

ANSWER_PROMPTS = rf"""
    SELECT query_id, '{SYSTEM_MESSAGE}' AS system_message,
        e'USER QUESTION:\n' || question || e'\n\nRETRIEVED DIRECTORY INFORMATION:\n' || context
            AS user_message,
        0.3::DOUBLE AS temperature, 800 AS max_tokens
    FROM ({_CONTEXTS})"""


def _build_cards_sql(hits_sql: str, excerpt_length: int) -> str:
    return f"""
    SELECT query_id, rank, score, upper(document_type) AS type,
        ifnull(business_name, 'Unknown Business') AS business_name, ifnull(rating, 0) AS rating,
        least(greatest(round_even(ifnull(rating, 0), 0), 0), 5)::INT AS filled_stars,
        repeat('★', filled_stars) || repeat('☆', 5 - filled_stars) AS star_bar,
        {_CAPITALIZED_SENTIMENT} AS sentiment, {excerpt(excerpt_length)} AS excerpt
    FROM ({hits_sql})"""


EVIDENCE_CARDS = _build_cards_sql(SEMANTIC_SEARCH, 300)

MULTI_TURN_QUESTIONS = """
    SELECT conv_id, turn,
        concat_ws(' ', lag(min(text)) OVER (PARTITION BY conv_id ORDER BY turn), min(text))
            AS question
    FROM conversations WHERE role = 'user' AND turn IS NOT NULL AND text <> ''
    GROUP BY conv_id, turn"""

CHAT_QUESTIONS = """
    SELECT *, lag(turn) OVER chat AS previous_turn,
        concat_ws(' ', lag(text) OVER chat, text) AS question
    FROM (SELECT DISTINCT * FROM chat_turns WHERE role = 'user')
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn)"""

_REQUESTS_WITH_DEFAULT_DOC_TYPE = """
    SELECT * REPLACE (ifnull(doc_type, 'review') AS doc_type) FROM search_requests"""
ANSWER_QUESTIONS_EVIDENCE = f"""
    SELECT query_id, question, source_ids, context
    FROM ({_build_contexts_sql(_REQUESTS_WITH_DEFAULT_DOC_TYPE, build_hits_sql(_REQUESTS_WITH_DEFAULT_DOC_TYPE))})"""

_CONSUMER_REQUESTS = f"""
    SELECT conv_id || '/' || turn AS query_id, conv_id, turn, text, question,
        {strip_whitespace_sql("city")} AS city, if(min_stars > 1, min_stars, NULL) AS min_stars,
        ifnull(top_k, 4) AS top_k
    FROM ({CHAT_QUESTIONS})"""
CONSUMER_CHAT_ANSWERS_EVIDENCE = f"""
    SELECT conv_id, turn, question, source_ids, context,
        if(len(source_ids) > 0, NULL, 'No businesses matching **"' || text || '"** were found. '
            || 'Try adjusting your city filter or star rating threshold.') AS no_match_reply
    FROM ({_build_text_contexts_sql(_CONSUMER_REQUESTS)})"""

_OWNER_REQUESTS = """
    SELECT prompt_id AS query_id, p.business_id, 'review' AS doc_type, 6 AS top_k,
        concat_ws(' ', nullif(if(b.business_id IS NULL, business_name, name), ''), prompt)
            AS question
    FROM owner_prompts p LEFT JOIN businesses b ON b.business_id = p.business_id"""
OWNER_COPILOT_ANSWERS_EVIDENCE = f"""
    SELECT query_id AS prompt_id, question, source_ids, evidence, context
    FROM ({_build_text_contexts_sql(_OWNER_REQUESTS)})"""

OWNER_EVIDENCE_CARDS = f"""
    SELECT * RENAME (query_id AS prompt_id)
    FROM ({_build_cards_sql(build_text_hits_sql(_OWNER_REQUESTS), 240)}) WHERE rank <= 4"""

_STANDING_REQUESTS = "SELECT topic_id AS query_id, question, 'review' AS doc_type FROM standing_questions"
RAW_TO_ANSWERS_EVIDENCE = f"""
    SELECT query_id AS topic_id, question, source_ids, context
    FROM ({_build_text_contexts_sql(_STANDING_REQUESTS)})"""
