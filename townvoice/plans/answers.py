"""Plans that build contexts, prompts and answers for search users, consumers and owners.

Answers come from the offline extractive generator, unless the session configures a hosted model
(see `townvoice.settings`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from townvoice.jobs import answers, end_to_end
from townvoice.models.encoders import word_encoder
from townvoice.models.generators import Prompt
from townvoice.operators import conversations, search
from townvoice.operators.context import build_context, build_prompts, evidence_table
from townvoice.operators.insights import summary_evidence
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.plans.search import semantic_search
from townvoice.schemas import REVIEW
from townvoice.settings import get_generator


def _create_answerer(inputs: PlanInputs) -> answers.Answerer:
    path = f"{inputs.work_dir}/answers"
    return answers.Answerer(inputs.spark, path, get_generator(inputs.spark))


def _build_contexts(inputs: PlanInputs) -> DataFrame:
    questions = inputs["search_requests"].select("query_id", "question")
    return build_context(questions, semantic_search(inputs.spark, inputs.data_dir))


def multi_turn_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search question for each user turn, using the previous user turn as context."""
    return conversations.multi_turn_questions(
        PlanInputs(spark, data_dir)["conversations"]
    )


def answer_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each request's hits into a single context string for the generator."""
    return _build_contexts(PlanInputs(spark, data_dir)).select("query_id", "context")


def answer_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt messages and model settings for answering each request from its context."""
    return build_prompts(_build_contexts(PlanInputs(spark, data_dir))).select(
        "query_id", *Prompt._fields
    )


def generated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prompt's stored completion or error. Failed prompts are retried on a later run."""
    inputs = PlanInputs(spark, data_dir)
    answerer = _create_answerer(inputs)
    model = lit(answerer.generator.name).alias("model")
    results = answerer.answer(_build_contexts(inputs))
    return results.select("query_id", model, "prompt_hash", "answer", "error")


def evidence_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each hit as the citation card shown to consumers beside an answer."""
    return evidence_table(semantic_search(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store each request's answer, and return it with its sources and context."""
    inputs = PlanInputs(spark, data_dir)
    requests = inputs["search_requests"]
    results = answers.answer_questions(
        requests, inputs.indexed_corpora(), _create_answerer(inputs)
    )
    return results.select("query_id", "question", "source_ids", "context", "answer")


def consumer_chat_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, store and return the reply to each user turn in the consumer chats."""
    inputs = PlanInputs(spark, data_dir)
    corpora = inputs.encoded_corpora(word_encoder())
    return answers.consumer_answers(
        inputs["chat_turns"], corpora, _create_answerer(inputs)
    ).select(
        "conv_id",
        "turn",
        "question",
        "source_ids",
        "context",
        "no_match_reply",
        "answer",
    )


def owner_copilot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer owners' questions from their business's reviews; return stored answers and quotes."""
    inputs = PlanInputs(spark, data_dir)
    prompts = inputs["owner_prompts"]
    corpora = inputs.encoded_corpora(word_encoder(), [REVIEW])
    results = answers.owner_answers(
        prompts, inputs["businesses"], corpora, _create_answerer(inputs)
    )
    return results.select(
        "prompt_id", "question", "source_ids", "evidence", "context", "answer"
    )


def owner_evidence_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation cards shown to an owner under an answer: its top four reviews."""
    inputs = PlanInputs(spark, data_dir)
    requests = conversations.owner_requests(
        inputs["owner_prompts"], inputs["businesses"]
    )
    hits = search.semantic_search(
        requests, inputs.encoded_corpora(word_encoder(), [REVIEW])
    )
    cards = evidence_table(
        hits, answers.OWNER_QUOTE_WIDTH, max_rank=answers.OWNER_QUOTES
    )
    return cards.withColumnRenamed("query_id", "prompt_id")


def business_review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the praise, complaints and areas to improve for each business, with sources."""
    inputs = PlanInputs(spark, data_dir)
    evidence = summary_evidence(
        inputs["standing_questions"], inputs["review_vectors"], inputs["reviews"]
    )
    summaries = answers.summarize_businesses(
        inputs["businesses"], evidence, inputs["reviews"], _create_answerer(inputs)
    )
    return summaries.select(
        col("query_id").alias("business_id"),
        "business_name",
        "praised_topics",
        "criticized_topics",
        "topics_to_improve",
        "source_ids",
        col("answer").alias("summary"),
    )


def raw_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (documents, stores, checks, search) to answer the standing questions."""
    inputs = PlanInputs(spark, data_dir)
    results = end_to_end.run_pipeline(
        inputs["standing_questions"].select(
            col("topic_id").alias("query_id"), "question"
        ),
        inputs.path("businesses"),
        inputs.path("reviews"),
        inputs.work_dir,
        word_encoder(),
        get_generator(spark),
        LOAD_TIME,
    )
    topic_id = col("query_id").alias("topic_id")
    return results.select(topic_id, "question", "source_ids", "context", "answer")
