"""Build search requests from consumer chat turns and owner prompts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lag, lit, struct, when

from townvoice.functions.ratings import MIN_STARS
from townvoice.functions.text import null_if_empty, strip
from townvoice.operators.filters import BOTH_CORPORA
from townvoice.schemas import REVIEW

TURNS_PER_BUCKET = 16_384
CONSUMER_TOP_K = 4
OWNER_TOP_K = 6


def user_turns(turns: DataFrame) -> DataFrame:
    """Return deduplicated user turns with a turn number. Assumes a turn's rows are identical."""
    return turns.filter((col("role") == "user") & col("turn").isNotNull()).distinct()


def with_previous_turn(turns: DataFrame) -> DataFrame:
    """Add ``previous_turn`` and ``question``, the previous and current text joined by a space.

    `turns` must have one row per ``conv_id`` and ``turn``. To avoid sorting a whole conversation in
    one task, turns are bucketed by turn number, and each bucket is joined to only the last turn of
    the previous bucket.
    """
    message = struct("turn", "text")
    bucketed = turns.withColumn("stretch", expr(f"turn div {TURNS_PER_BUCKET}"))
    boundary_turns = (
        bucketed.groupBy("conv_id", "stretch")
        .agg(F.max(message).alias("last"))
        .withColumn(
            "last", lag("last").over(Window.partitionBy("conv_id").orderBy("stretch"))
        )
    )
    prev_in_bucket = lag(message).over(
        Window.partitionBy("conv_id", "stretch").orderBy("turn")
    )
    return (
        bucketed.join(boundary_turns, ["conv_id", "stretch"])
        .withColumn("previous", coalesce(prev_in_bucket, "last"))
        .select(
            *turns.columns,
            col("previous.turn").alias("previous_turn"),
            concat_ws(" ", "previous.text", "text").alias("question"),
        )
    )


def multi_turn_questions(conversations: DataFrame) -> DataFrame:
    """Build a search question per non-empty user turn, resolving duplicates by minimum text."""
    valid_turns = conversations.filter(
        (col("role") == "user") & col("turn").isNotNull() & (col("text") != "")
    )
    turns = valid_turns.groupBy("conv_id", "turn").agg(F.min("text").alias("text"))
    return with_previous_turn(turns).select("conv_id", "turn", "question")


def consumer_requests(chat_turns: DataFrame) -> DataFrame:
    """Build one request over both corpora per user turn, using that turn's search settings.

    Selecting the lowest available rating disables the rating filter.
    """
    return with_previous_turn(user_turns(chat_turns)).select(
        concat_ws(":", "conv_id", "turn").alias("query_id"),
        "conv_id",
        "turn",
        "text",
        "question",
        lit(BOTH_CORPORA).alias("doc_type"),
        strip("city").alias("city"),
        when(col("min_stars") > MIN_STARS, col("min_stars")).alias("min_stars"),
        coalesce("top_k", lit(CONSUMER_TOP_K)).alias("top_k"),
    )


def owner_requests(prompts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build one review search request per owner prompt, filtered to the owner's business.

    The question is prefixed with the listing's current name, or with the prompt's business name if
    the business is not listed.
    """
    listings = businesses.select("business_id", struct("name").alias("listing"))
    owner_listings = listings.join(prompts, "business_id", "left_semi")
    is_listed = col("listing").isNotNull()
    name = when(is_listed, col("listing.name")).otherwise(col("business_name"))
    return prompts.join(owner_listings, "business_id", "left").select(
        col("prompt_id").alias("query_id"),
        "prompt_id",
        concat_ws(" ", null_if_empty(name), "prompt").alias("question"),
        lit(REVIEW).alias("doc_type"),
        "business_id",
        lit(OWNER_TOP_K).alias("top_k"),
    )
