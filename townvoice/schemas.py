"""Input table schemas and the names of the two corpora."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUSINESS = "business"
REVIEW = "review"
CORPORA = (BUSINESS, REVIEW)

# A document ID is the corpus prefix followed by the ID of the source row in the raw table.
DOCUMENT_PREFIX = {BUSINESS: "doc_biz_", REVIEW: "doc_rev_"}
RAW_TABLE = {BUSINESS: "businesses", REVIEW: "reviews"}
ID_COLUMN = {BUSINESS: "business_id", REVIEW: "review_id"}

# Vector store column that holds a quantized copy of each embedding, one byte per dimension.
BYTE_CODES = "byte_codes"

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_COLUMNS = {day: f"hours_{day.lower()}" for day in WEEKDAYS}

# Maps each business attribute's label in the document text to its column, in display order.
ATTRIBUTE_COLUMNS = {
    "creditcards": "attributes_businessacceptscreditcards",
    "parking": "attributes_businessparking",
    "pricerange": "attributes_restaurantspricerange2",
    "delivery": "attributes_restaurantsdelivery",
    "takeout": "attributes_restaurantstakeout",
    "outdoorseating": "attributes_outdoorseating",
    "wifi": "attributes_wifi",
}

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
VECTOR = ArrayType(FloatType())


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_feed_schema(table_schema: StructType) -> StructType:
    metadata_schema = _table(change_id=LONG, changed_at=TimestampNTZType(), op=TEXT)
    return StructType(metadata_schema.fields + table_schema.fields)


BUSINESSES = _table(
    business_id=TEXT,
    name=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    categories=TEXT,
    stars=DOUBLE,
    review_count=LONG,
    is_open=LONG,
    **dict.fromkeys(HOURS_COLUMNS.values(), TEXT),
    **dict.fromkeys(ATTRIBUTE_COLUMNS.values(), TEXT),
)
REVIEWS = _table(
    review_id=TEXT,
    business_id=TEXT,
    user_id=TEXT,
    date=DateType(),
    stars=DOUBLE,
    text=TEXT,
)

# Optional columns that a search request can set in addition to its ID and question.
SEARCH_OPTIONS = _table(
    doc_type=TEXT,
    city=TEXT,
    min_stars=DOUBLE,
    sentiment=TEXT,
    business_id=TEXT,
    top_k=IntegerType(),
)

TABLES = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "business_vectors": _table(business_id=TEXT, embedding=VECTOR),
    "review_vectors": _table(review_id=TEXT, business_id=TEXT, embedding=VECTOR),
    "business_changes": _build_change_feed_schema(BUSINESSES),
    "review_changes": _build_change_feed_schema(REVIEWS),
    "dump_lines": _table(line_id=LONG, entity=TEXT, line=TEXT),
    "search_requests": _table(
        query_id=LONG,
        question=TEXT,
        **{option.name: option.dataType for option in SEARCH_OPTIONS},
        embedding=VECTOR,
    ),
    "chat_turns": _table(
        conv_id=LONG,
        turn=LONG,
        role=TEXT,
        text=TEXT,
        sent_at=TimestampNTZType(),
        city=TEXT,
        min_stars=DOUBLE,
        top_k=IntegerType(),
    ),
    "conversations": _table(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
    "owner_prompts": _table(
        prompt_id=LONG, business_id=TEXT, business_name=TEXT, prompt=TEXT
    ),
    "lookup_terms": _table(term_id=LONG, term=TEXT),
    "standing_questions": _table(
        topic_id=LONG, topic=TEXT, question=TEXT, embedding=VECTOR
    ),
}
