"""Brute-force DuckDB reference queries for `townvoice.plans.insights`, for small tables only."""

from townvoice.plans.documents_sql import (
    DISTINCT_REVIEWS,
    PRIMARY_CATEGORY,
    NORMALIZED_CITY,
    tokenize_sql,
)
from townvoice.plans.vectors_sql import inner_product_sql

_ENCODED_REVIEWS = f"""
    SELECT review_id, r.business_id, sentiment, embedding
    FROM ({DISTINCT_REVIEWS}) r JOIN review_vectors USING (review_id)
    WHERE r.business_id IS NOT NULL"""
_TOPIC_SCORES = f"""
    SELECT r.*, topic_id, topic, {inner_product_sql("r.embedding", "q.embedding")} AS score
    FROM ({_ENCODED_REVIEWS}) r, standing_questions q"""
_IS_NONZERO_VECTOR = f"{inner_product_sql('embedding', 'embedding')} > 0"

OWNER_BRIEFINGS = f"""
    SELECT business_id, topic_id, row_number() OVER (
            PARTITION BY business_id, topic_id ORDER BY score DESC, review_id)::INT AS rank,
        review_id, score, sentiment
    FROM ({_TOPIC_SCORES}) SEMI JOIN businesses USING (business_id) QUALIFY rank <= 6"""

BUSINESS_PAIN_POINTS = f"""
    SELECT business_id, topic_id, topic, count(*) AS total_reviews,
        count(*) FILTER (sentiment = 'positive') AS pos_cnt,
        count(*) FILTER (sentiment = 'negative') AS neg_cnt,
        100 * neg_cnt / total_reviews AS neg_pct,
        row_number() OVER (PARTITION BY business_id ORDER BY neg_cnt DESC, topic_id)::INT
            AS pain_rank
    FROM (
        FROM ({_TOPIC_SCORES}) WHERE {_IS_NONZERO_VECTOR}
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY score DESC, topic_id) = 1)
    GROUP BY business_id, topic_id, topic"""

REPRESENTATIVE_REVIEWS = f"""
    WITH members AS ({_ENCODED_REVIEWS}),
    compared AS (
        SELECT business_id, sentiment, a.review_id, count(*) AS group_size,
            avg({inner_product_sql("a.embedding", "b.embedding")}) AS closeness
        FROM members a JOIN members b USING (business_id, sentiment) GROUP BY ALL)
    SELECT business_id, sentiment, row_number() OVER (
            PARTITION BY business_id, sentiment ORDER BY closeness DESC, review_id)::INT AS rank,
        review_id, group_size, closeness
    FROM compared QUALIFY rank <= 3"""

COMPLAINT_TERMS = f"""
    WITH opinions AS (
        SELECT review_id, text, sentiment, {PRIMARY_CATEGORY} AS primary_category,
            count(*) FILTER (sentiment = 'negative') OVER (PARTITION BY primary_category) AS n,
            count(*) FILTER (sentiment = 'positive') OVER (PARTITION BY primary_category) AS p
        FROM ({DISTINCT_REVIEWS}) JOIN businesses USING (business_id)),
    lifts AS (
        SELECT primary_category, word, count(*) FILTER (sentiment = 'negative') AS neg_reviews,
            count(*) FILTER (sentiment = 'positive') AS pos_reviews,
            ((neg_reviews + 1) * (p + 2)) / ((pos_reviews + 1) * (n + 2)) AS lift
        FROM (SELECT DISTINCT * EXCLUDE text, {tokenize_sql("text")} AS word FROM opinions)
        WHERE primary_category <> '' GROUP BY primary_category, word, n, p)
    SELECT primary_category,
        row_number() OVER (PARTITION BY primary_category ORDER BY lift DESC, word)::INT AS rank,
        word, neg_reviews, pos_reviews, lift
    FROM lifts WHERE neg_reviews >= 5 QUALIFY rank <= 10"""

_BIAS_ITERATION_CTES = "".join(f""",
    half_{n} AS (
        SELECT * REPLACE (sum(surplus - user_effect) OVER own / (count(*) OVER own + 5) AS effect)
        FROM pass_{n} WINDOW own AS (PARTITION BY business_id)),
    pass_{n + 1} AS (
        SELECT * REPLACE (sum(surplus - effect) OVER own / (count(*) OVER own + 5) AS user_effect)
        FROM half_{n} WINDOW own AS (PARTITION BY user_id))""" for n in range(10))
FAIR_RATINGS = f"""
    WITH pass_0 AS (
        SELECT business_id, user_id, stars, avg(stars) OVER () AS mean, stars - mean AS surplus,
            0 AS effect, 0 AS user_effect
        FROM ({DISTINCT_REVIEWS})
        WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL){_BIAS_ITERATION_CTES}
    SELECT business_id, count(*) AS rated_reviews, avg(stars) AS avg_stars,
        max(mean + effect) AS adjusted_stars
    FROM pass_10 GROUP BY ALL"""

SIMILAR_BUSINESSES = f"""
    WITH members AS (
        SELECT business_id, state, {NORMALIZED_CITY} AS town, embedding
        FROM businesses JOIN business_vectors USING (business_id) WHERE {_IS_NONZERO_VECTOR}),
    pairs AS (
        SELECT a.business_id, b.business_id AS similar_id,
            {inner_product_sql("a.embedding", "b.embedding")} AS score
        FROM members a JOIN members b USING (state, town) WHERE a.business_id <> b.business_id)
    SELECT business_id,
        row_number() OVER (PARTITION BY business_id ORDER BY score DESC, similar_id)::INT AS rank,
        similar_id, score
    FROM pairs QUALIFY rank <= 5"""

COMPETITOR_GROUPS = f"""
    WITH RECURSIVE lists AS ({SIMILAR_BUSINESSES}),
    links AS (
        SELECT a.business_id, a.similar_id FROM lists a
        JOIN lists b ON b.business_id = a.similar_id AND b.similar_id = a.business_id),
    reached AS (
        SELECT business_id AS origin, business_id FROM businesses
        UNION
        SELECT origin, similar_id FROM reached JOIN links USING (business_id))
    SELECT origin AS business_id, min(reached.business_id) AS group_id, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.business_id = origin)::INT AS links
    FROM reached GROUP BY origin"""

NEARBY_COMPETITORS = f"""
    WITH shops AS (
        SELECT business_id, stars, {PRIMARY_CATEGORY} AS category, radians(latitude) AS lat,
            radians(longitude) AS lon
        FROM businesses
        WHERE is_open = 1 AND category <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180),
    pairs AS (
        SELECT a.business_id, b.business_id AS other_id, b.stars > a.stars AS is_better,
            2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
                + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
        FROM shops a JOIN shops b USING (category) WHERE a.business_id <> b.business_id AND km <= 2)
    SELECT business_id, count(km) AS competitors, count(*) FILTER (is_better) AS better_rated,
        first(other_id ORDER BY km, other_id) AS nearest_id, min(km) AS nearest_km
    FROM shops LEFT JOIN pairs USING (business_id) GROUP BY business_id"""
