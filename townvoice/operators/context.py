"""Build LLM contexts, prompts and citations from ranked search hits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    initcap,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from townvoice.functions.ratings import MAX_STARS, clip, star_bar, round_stars
from townvoice.functions.text import excerpt, null_if_empty, render_template, strip
from townvoice.operators.ranking import collect_ranked_list, or_empty
from townvoice.schemas import BUSINESS, REVIEW

CORPUS_NAME = "directory"
TEMPERATURE = 0.3
MAX_TOKENS = 800

# Context and user message templates for `render_template`.
REVIEW_BLOCK = """\
REVIEW {number}
Business: {business_name:Unknown Business}
City: {shown.location}
Rating: {rating!n:N/A}/5
Sentiment: {shown.sentiment:N/A}
Date: {review_date:N/A}

Review:
{shown.text}"""
BUSINESS_BLOCK = """\
BUSINESS PROFILE {number}
Name: {business_name:Unknown Business}
Category: {primary_category:N/A}
Location: {shown.location}
Rating: {rating!n:N/A}/5
Price Range: {price_range:N/A}

Description:
{shown.text}"""
BLOCK_SEPARATOR = "\n\n" + "─" * 60 + "\n\n"
NO_HITS = "No relevant {corpus} information was found for this query."
USER_MESSAGE = """\
USER QUESTION:
{question}

RETRIEVED {corpus} INFORMATION:
{context}"""

SYSTEM_MESSAGE = (
    "You answer questions about local businesses. The listings and reviews in the message are your "
    "context, and that context is the only thing you may use: never invent a detail or add one "
    "from elsewhere. Where it leaves the question open, admit the gap. Keep what the sources "
    "report apart from any advice of your own. Be brief, name the reviews you rely on by their "
    "numbers, and use a list where it makes the answer easier to read."
)


def number_by_type(hits: DataFrame) -> DataFrame:
    """Add ``number``, the row number by rank within each query and document type."""
    window = Window.partitionBy("query_id", "document_type").orderBy("rank")
    return hits.withColumn("number", row_number().over(window))


def context_blocks(hits: DataFrame) -> DataFrame:
    """Add each hit's rendered context ``block``, which is null for unknown document types."""
    fields = struct(
        concat_ws(", ", null_if_empty("city"), null_if_empty("state")).alias(
            "location"
        ),
        initcap(null_if_empty("sentiment")).alias("sentiment"),
        strip("document_text").alias("text"),
    )
    doc_type = col("document_type")
    block = when(doc_type == REVIEW, render_template(REVIEW_BLOCK))
    block = block.when(doc_type == BUSINESS, render_template(BUSINESS_BLOCK))
    return (
        number_by_type(hits)
        .withColumn("shown", fields)
        .withColumn("block", block)
        .drop("shown")
    )


def build_context(
    questions: DataFrame, hits: DataFrame, corpus_name: str = CORPUS_NAME
) -> DataFrame:
    """Add ``context``, ``sources`` and ``source_ids`` to each question from its hits."""
    contexts = (
        context_blocks(hits)
        .groupBy("query_id")
        .agg(
            collect_ranked_list(struct(*hits.drop("query_id").columns)).alias(
                "sources"
            ),
            array_join(collect_ranked_list("block"), BLOCK_SEPARATOR).alias("context"),
        )
    )
    no_hits_message = lit(NO_HITS.format(corpus=corpus_name))
    return questions.join(contexts, "query_id", "left").select(
        *questions.columns,
        or_empty("sources")["document_id"].alias("source_ids"),
        or_empty("sources"),
        coalesce("context", no_hits_message).alias("context"),
    )


def build_prompts(
    contexts: DataFrame,
    system_message: str = SYSTEM_MESSAGE,
    corpus_name: str = CORPUS_NAME,
) -> DataFrame:
    """Add the system message, user message and generation settings for a grounded answer."""
    prompt_cols = {
        "system_message": lit(system_message),
        "user_message": render_template(USER_MESSAGE),
        "temperature": lit(TEMPERATURE),
        "max_tokens": lit(MAX_TOKENS),
    }
    with_corpus = contexts.withColumn("corpus", lit(corpus_name.upper()))
    return with_corpus.withColumns(prompt_cols).drop("corpus")


def evidence_table(
    hits: DataFrame, width: int = 300, newline: str = " ", max_rank: int | None = None
) -> DataFrame:
    """Return one citation per hit up to `max_rank`, with an excerpt of `width` code points."""
    rating = coalesce("rating", lit(0.0))
    filled_stars = round_stars(clip(rating, 0, MAX_STARS))
    top_hits = hits if max_rank is None else hits.filter(col("rank") <= max_rank)
    return top_hits.select(
        "query_id",
        "rank",
        "score",
        upper("document_type").alias("type"),
        coalesce("business_name", lit("Unknown Business")).alias("business_name"),
        rating.alias("rating"),
        filled_stars.alias("filled_stars"),
        star_bar(filled_stars).alias("star_bar"),
        initcap("sentiment").alias("sentiment"),
        excerpt("document_text", width, newline).alias("excerpt"),
    )
