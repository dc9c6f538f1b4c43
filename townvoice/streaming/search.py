"""Streaming jobs for chat turns, search requests and newly indexed vectors."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when
from pyspark.sql.streaming import StreamingQuery

from townvoice.operators.conversations import with_previous_turn, user_turns
from townvoice.operators.corpora import Corpora
from townvoice.operators.filters import prepare_requests
from townvoice.operators.search import semantic_search
from townvoice.operators.search_variants import summarize_hits
from townvoice.operators.similarity import FilterConditions, threshold_join
from townvoice.sources.layouts import Keys
from townvoice.sources.tables import Table
from townvoice.streaming.arrivals import Schedule

QUESTION_KEY = ("conv_id", "turn")
RESULT_KEY = ("query_id",)
MATCH_KEY = ("query_id", "review_id")


def stream_chat_questions(
    turns: DataFrame, questions: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the search question for each user turn into a table keyed by `QUESTION_KEY`.

    The table stores each turn's text, so it also serves as conversation state. A late-arriving turn
    inserts its own row and updates the next turn's; no other rows are upserted.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        new_turns = user_turns(batch_df).select(*QUESTION_KEY, "text")
        if not questions.exists():
            questions.merge(with_previous_turn(new_turns))
            return
        existing = Keys.of(new_turns.select("conv_id")).select(questions.read())
        history = existing.select(new_turns.columns).union(new_turns).distinct()
        questions.merge(with_previous_turn(history).subtract(existing))

    return schedule.start(turns, upsert_batch)


def stream_search_requests(
    requests: DataFrame, corpora: Corpora, results: Table, schedule: Schedule
) -> StreamingQuery:
    """Run each micro-batch of requests in one pass over the corpora and log the hits."""

    def search_batch(batch_df: DataFrame) -> DataFrame:
        return summarize_hits(batch_df, semantic_search(batch_df, corpora))

    return schedule.append(requests, search_batch, results)


def stream_saved_search_matches(
    vectors: DataFrame,
    saved_searches: DataFrame,
    matches: Table,
    schedule: Schedule,
    min_score: float = 0.75,
    min_score_for_one_business: float = 0.5,
) -> StreamingQuery:
    """Record incoming review vectors that meet a saved search's similarity threshold.

    A search scoped to a business matches only that business's reviews and uses the lower
    `min_score_for_one_business` threshold.
    """
    threshold = when(isnull("business_id"), min_score).otherwise(
        min_score_for_one_business
    )
    searches = prepare_requests(saved_searches).select(
        "query_id", "embedding", "business_id", threshold.alias("min_score")
    )
    find_matches = partial(
        threshold_join, searches, conditions=FilterConditions(equal=("business_id",))
    )
    return schedule.append(vectors, find_matches, matches)
