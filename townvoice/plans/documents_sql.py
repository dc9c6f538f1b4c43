"""DuckDB reference queries for `townvoice.plans.documents`, plus shared SQL fragments."""

SENTIMENT = "CASE WHEN stars >= 4 THEN 'positive' WHEN stars = 3 THEN 'neutral' ELSE 'negative' END"
PRIMARY_CATEGORY = "trim(string_split(categories, ',')[1], ' ')"
NORMALIZED_CITY = "nullif(lower(trim(city, ' ')), '')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
LOAD_TIME = "TIMESTAMP '2024-01-01 00:00:00'"

LABELLED_REVIEWS = f"SELECT *, {SENTIMENT} AS sentiment FROM reviews"
DISTINCT_REVIEWS = f"SELECT DISTINCT * FROM ({LABELLED_REVIEWS})"


def format_number_sql(value: str) -> str:
    """Return SQL that formats a double as a string without scientific notation."""
    fixed_point = (
        rf"regexp_replace({value}::TEXT::DECIMAL(38, 20)::TEXT, '(\.\d+?)0+$', '\1')"
    )
    return f"if(contains({value}::TEXT, 'e'), {fixed_point}, {value}::TEXT)"


def strip_whitespace_sql(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def tokenize_sql(text: str) -> str:
    """Return SQL that explodes text into one row per lowercase token."""
    return f"lower(unnest(regexp_extract_all({text}, '[A-Za-z0-9]+')))"


def build_business_documents_sql(businesses: str) -> str:
    """Return SQL that builds gold documents from a relation of businesses."""
    return f"""
    SELECT 'doc_biz_' || business_id AS document_id, business_id, name AS business_name, address,
        city, state, postal_code, latitude, longitude, {PRIMARY_CATEGORY} AS primary_category,
        string_split(categories, ',') AS category_list, stars AS business_rating, review_count,
        attributes_restaurantspricerange2 AS price_range, is_open,
        concat('Monday: ' || hours_monday || ' | ', 'Tuesday: ' || hours_tuesday || ' | ',
            'Wednesday: ' || hours_wednesday || ' | ', 'Thursday: ' || hours_thursday || ' | ',
            'Friday: ' || hours_friday || ' | ', 'Saturday: ' || hours_saturday || ' | ',
            'Sunday: ' || hours_sunday) AS hours,
        concat('creditcards=' || attributes_businessacceptscreditcards || ', ',
            'parking=' || attributes_businessparking || ', ', 'pricerange=' || price_range || ', ',
            'delivery=' || attributes_restaurantsdelivery || ', ',
            'takeout=' || attributes_restaurantstakeout || ', ',
            'outdoorseating=' || attributes_outdoorseating || ', ',
            'wifi=' || attributes_wifi) AS business_features,
        concat_ws(chr(10),
            format('Business Name: {{}}', ifnull(name, 'Unknown')),
            format('Primary Category: {{}}', ifnull(primary_category, 'N/A')),
            format('Categories: {{}}', ifnull(categories, 'N/A')),
            concat('Location: ', address, ', ', city, ', ', state, ' ', postal_code),
            format('Coordinates: Lat {{}}, Lon {{}}', ifnull({format_number_sql("latitude")}, 'N/A'),
                ifnull({format_number_sql("longitude")}, 'N/A')),
            format('Rating: {{}} stars ({{}} reviews)', ifnull({format_number_sql("stars")}, 'N/A'),
                ifnull(review_count, 0)),
            format('Price Range: {{}}', ifnull(price_range, 'N/A')),
            format('Operating Status: {{}}', if(is_open = 1, 'Open', 'Closed')),
            format('Hours: {{}}', hours),
            format('Features: {{}}', business_features)) AS document_text,
        'business' AS document_type, {LOAD_TIME} AS last_updated
    FROM {businesses}"""


def build_review_documents_sql(reviews: str, businesses: str = "businesses") -> str:
    """Return SQL that builds gold documents from a relation of reviews."""
    return f"""
    SELECT 'doc_rev_' || review_id AS document_id, review_id, business_id, user_id, business_name,
        city, state, primary_category, date AS review_date, stars, {SENTIMENT} AS sentiment,
        ifnull(length(text), 0) AS review_length,
        concat_ws(chr(10),
            concat('Review for ', ifnull(business_name, 'Unknown Business'),
                ' (', city, ', ', state, ')'),
            format('Category: {{}}', ifnull(primary_category, 'N/A')),
            format('Review Rating: {{}} stars', ifnull({format_number_sql("stars")}, 'N/A')),
            format('Date: {{}}', ifnull(date::TEXT, 'N/A')),
            format('Sentiment: {{}}', sentiment),
            concat('Content: ', text)) AS document_text,
        'review' AS document_type, {LOAD_TIME} AS last_updated
    FROM {reviews} LEFT JOIN (
        SELECT business_id, name AS business_name, city, state,
            {PRIMARY_CATEGORY} AS primary_category
        FROM {businesses}) USING (business_id)"""


GOLD_BUSINESS_DOCUMENTS = build_business_documents_sql("businesses")
GOLD_REVIEW_DOCUMENTS = build_review_documents_sql("reviews")
ALL_DOCUMENTS = f"""
    SELECT *, coalesce(business_rating, stars) AS rating
    FROM (({GOLD_BUSINESS_DOCUMENTS}) UNION ALL BY NAME ({GOLD_REVIEW_DOCUMENTS}))"""
DOCUMENT_TYPES = "(VALUES ('business'), ('review')) AS types(document_type)"

BUSINESS_PROFILE_TEXT = (
    f"SELECT business_id, document_text FROM ({GOLD_BUSINESS_DOCUMENTS})"
)

GOLD_LAYER_BUILD = f"""
    SELECT document_type, count(document_id) AS row_count,
        count(DISTINCT document_id) AS document_count,
        ifnull(sum(length(document_text)), 0)::BIGINT AS text_chars
    FROM {DOCUMENT_TYPES} LEFT JOIN ({ALL_DOCUMENTS}) USING (document_type) GROUP BY ALL"""

PREVIEW_DOCUMENTS = f"""
    SELECT document_type,
        row_number() OVER (PARTITION BY document_type ORDER BY document_id)::INT AS position,
        document_id, business_name, city, state, rating, document_text
    FROM ({ALL_DOCUMENTS}) QUALIFY position <= 5"""

# Start a new chunk only if the previous one did not reach the end of the text.
_CHUNK_OFFSETS = "range(0, greatest(length(document_text) - 200, 1), 800)"


def _build_chunks_sql(documents: str, metadata_columns: str) -> str:
    return f"""
    SELECT document_id || '_' || (start // 800) AS chunk_id, document_id,
        (start // 800)::INT AS chunk_number, business_name, city, state, {metadata_columns},
        substring(document_text, start + 1, 1000) AS chunk_text, document_type
    FROM (SELECT *, unnest({_CHUNK_OFFSETS}) AS start FROM ({documents}))"""


BUSINESS_CHUNKS = _build_chunks_sql(
    GOLD_BUSINESS_DOCUMENTS, "primary_category, business_rating"
)
REVIEW_CHUNKS = _build_chunks_sql(GOLD_REVIEW_DOCUMENTS, "stars, sentiment")

CHUNK_STATS = f"""
    SELECT document_type, count(chunks) AS document_count,
        ifnull(sum(chunks), 0)::BIGINT AS chunk_count, avg(chunks) AS avg_chunks,
        max(chunks)::INT AS max_chunks
    FROM {DOCUMENT_TYPES}
    LEFT JOIN (SELECT document_type, len({_CHUNK_OFFSETS}) AS chunks FROM ({ALL_DOCUMENTS}))
        USING (document_type)
    GROUP BY ALL"""

RAW_TABLE_VALIDATION = f"""
    SELECT 'businesses' AS table_name, rule, failing_rows, total_rows FROM (
        UNPIVOT (
            SELECT count(*) AS total_rows,
                count(*) FILTER (ifnull(trim(name, ' '), '') = '') AS missing_name,
                count(*) FILTER (ifnull(trim(city, ' '), '') = '') AS missing_city,
                count(*) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE)
                    AS bad_coordinates,
                count(*) FILTER ((stars BETWEEN 1 AND 5) IS NOT TRUE) AS bad_stars
            FROM businesses)
        ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule VALUE failing_rows)
    UNION ALL
    SELECT 'reviews', rule, failing_rows, total_rows FROM (
        UNPIVOT (
            SELECT count(*) AS total_rows, count(*) - count(DISTINCT review_id) AS repeated_row,
                count(*) FILTER (b.business_id IS NULL) AS unknown_business,
                count(*) FILTER ((r.stars IN (1, 2, 3, 4, 5)) IS NOT TRUE) AS bad_stars,
                count(*) FILTER (date IS NULL) AS missing_date,
                count(*) FILTER (ifnull({strip_whitespace_sql("text")}, '') = '') AS empty_text
            FROM reviews r LEFT JOIN businesses b ON r.business_id = b.business_id)
        ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule VALUE failing_rows)"""
