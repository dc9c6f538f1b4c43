"""Generate answers from retrieved documents and store them with their sources."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from townvoice.functions.ratings import POSITIVE
from townvoice.functions.text import excerpt, render_template
from townvoice.jobs.search import Option, Retriever, to_requests_df
from townvoice.models.generators import Generator, Prompt, extractive_generator
from townvoice.operators.context import (
    CORPUS_NAME,
    SYSTEM_MESSAGE,
    build_context,
    build_prompts,
)
from townvoice.operators.conversations import consumer_requests, owner_requests
from townvoice.operators.corpora import Corpora
from townvoice.operators.distribution import broadcast_if_small
from townvoice.operators.documents import distinct_reviews, review_documents
from townvoice.operators.generation import generate_answers
from townvoice.operators.ranking import collect_ranked_list, or_empty
from townvoice.operators.search import select_hit_columns, semantic_search
from townvoice.schemas import REVIEW
from townvoice.sources import files
from townvoice.sources.layouts import ParquetLayout
from townvoice.sources.tables import Table
from townvoice.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

OWNER_QUOTES = 4
OWNER_QUOTE_WIDTH = 240

# Fallback reply for consumers when the search returns no hits.
NO_MATCH_REPLY = (
    'No businesses matching **"{text}"** were found. '
    "Try adjusting your city filter or star rating threshold."
)
SUMMARY_QUESTION = (
    "Write a short account of {business_name:this business} for its owner: what customers "
    "praise, what they complain about, and what could be improved. Over all its reviews, praise is "
    "mostly about {praised_topics} and complaints about {criticized_topics}; its weak points are "
    "{topics_to_improve}."
)

# Limit rows per file: each is about 10 KB with context and sources, and one task sorts a whole file.
ANSWER_LAYOUT = ParquetLayout(
    ("query_id",), probed=("query_id",), group_rows=1024, file_groups=16
)


@dataclass(frozen=True)
class Answerer:
    """Generates answers with `generator` and stores them at `path`, keyed by ``query_id``."""

    spark: SparkSession
    path: str
    generator: Generator = field(default_factory=extractive_generator)
    corpus_name: str = CORPUS_NAME
    system_message: str = SYSTEM_MESSAGE

    @property
    def table(self) -> Table:
        """The table of answers, including their contexts and sources."""
        return Table(self.spark, self.path, ANSWER_LAYOUT.order, ANSWER_LAYOUT)

    def contexts(self, questions: DataFrame, hits: DataFrame) -> DataFrame:
        """Build each question's context and sources from its search hits."""
        return build_context(questions, hits, self.corpus_name)

    def answer(
        self, contexts: DataFrame, fixed_reply_column: str | None = None
    ) -> DataFrame:
        """Answer the contexts and return the stored rows, each with an ``answer`` or an ``error``.

        Prompts this generator has already answered reuse the cached answer; failed prompts are
        retried. The stored sources always come from this call, even when the answer is reused.
        `fixed_reply_column` is passed through to `generate_answers`.
        """
        return self._answer(
            materialize(contexts), ["query_id", "prompt_hash"], fixed_reply_column
        )

    def refresh(self, contexts: DataFrame) -> DataFrame:
        """Upsert the contexts and report how each answer changed.

        An answer is reused if its question and context are unchanged, regardless of which generator
        produced it. All others, including failed and missing answers, are regenerated. Returns the
        stored rows with a ``regenerated`` flag, the ``old_answer``, and ``dropped_ids``, the
        previous sources that are no longer cited.
        """
        existing = self.table.read()
        contexts = materialize(contexts)
        content_hash = _digest("question", "context")
        previous = materialize(
            existing.join(contexts, "query_id", "left_semi").select(
                "query_id",
                content_hash.alias("old_wording"),
                col("source_ids").alias("old_ids"),
                col("answer").alias("old_answer"),
            )
        )
        stored = self._answer(contexts, ["query_id", "question", "context"])
        diff_columns = {
            "dropped_ids": array_except(or_empty("old_ids"), "source_ids"),
            "regenerated": isnull("old_answer") | (col("old_wording") != content_hash),
        }
        compared = stored.join(previous, "query_id", "left").withColumns(diff_columns)
        return compared.drop("old_wording", "old_ids")

    def _answer(
        self,
        contexts: DataFrame,
        cache_key: list[str],
        fixed_reply_column: str | None = None,
    ) -> DataFrame:
        """Answer materialized contexts, reusing stored answers that match on `cache_key`."""
        table = self.table
        prompts = build_prompts(contexts, self.system_message, self.corpus_name)
        pending = prompts = prompts.withColumns(
            {
                "prompt_hash": _digest(lit(self.generator.name), *Prompt._fields),
                "context_hash": _digest(*contexts.columns),
            }
        )
        is_first_run = not table.exists()
        if not is_first_run:
            answered = table.read().filter(isnotnull("answer"))
            pending = materialize(prompts.join(answered, cache_key, "left_anti"))
            cached_columns = [
                name
                for name in ("prompt_hash", "answer", "error")
                if name not in cache_key
            ]
            cached = answered.selectExpr(
                *cache_key, *cached_columns, "context_hash AS stored"
            )
            reused = prompts.drop(*Prompt._fields, *cached_columns).join(
                cached, cache_key
            )
            context_updates = materialize(
                reused.filter("context_hash <> stored").drop("stored")
            )
            if not context_updates.isEmpty():
                table.merge(context_updates)

        num_pending = pending.count()
        log.info("%d prompts go to %s", num_pending, self.generator.name)
        if num_pending or is_first_run:
            for batch in _split_into_batches(
                pending, int(num_pending // self.generator.save_every) + 1
            ):
                answers = generate_answers(batch, self.generator, fixed_reply_column)
                table.merge(answers.drop(*Prompt._fields))
        stored = table.read()
        return stored if is_first_run else stored.join(prompts, "query_id", "left_semi")


def _digest(*columns: Column | str) -> Column:
    return sha2(to_json(struct(*columns)), 256)


def _split_into_batches(prompts: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Hash-partition the prompts into roughly equal batches that can be read independently."""
    if num_batches <= 1:
        yield prompts
        return
    spark = prompts.sparkSession
    temp_dir = new_temp_path(spark, "prompts")
    batched = prompts.withColumn("share", pmod(xxhash64("query_id"), lit(num_batches)))
    batched.repartition("share").write.partitionBy("share").parquet(temp_dir)
    for partition in sorted(files.names(spark, temp_dir, "share=*")):
        yield spark.read.schema(prompts.schema).parquet(f"{temp_dir}/{partition}")


def _retrieve_contexts(
    requests: DataFrame, corpora: Corpora, answerer: Answerer, retrieve: Retriever
) -> DataFrame:
    hits = retrieve(requests, corpora, doc_type=REVIEW)
    return answerer.contexts(requests.select("query_id", "question"), hits)


def answer_questions(
    questions: DataFrame | str,
    corpora: Corpora,
    answerer: Answerer,
    *,
    retrieve: Retriever = semantic_search,
    **options: Option,
) -> DataFrame:
    """Retrieve context and generate answers for one question or a DataFrame of questions.

    Questions with no hits are still answered. Requests without a ``doc_type`` default to reviews.
    See `to_requests_df` for `options`.
    """
    requests = to_requests_df(answerer.spark, questions, **options)
    return answerer.answer(_retrieve_contexts(requests, corpora, answerer, retrieve))


def refresh_answers(
    questions: DataFrame | str,
    corpora: Corpora,
    answerer: Answerer,
    *,
    retrieve: Retriever = semantic_search,
    **options: Option,
) -> DataFrame:
    """Refresh the answers stored by `answer_questions` after the corpora change.

    Retrieval is rerun for every question, since a change can surface a document that no previous
    answer cited. The generator is called only for changed contexts; see `Answerer.refresh`.
    """
    requests = to_requests_df(answerer.spark, questions, **options)
    return answerer.refresh(_retrieve_contexts(requests, corpora, answerer, retrieve))


def consumer_answers(
    chat_turns: DataFrame, corpora: Corpora, answerer: Answerer
) -> DataFrame:
    """Answer each user turn from both corpora, using the previous turn as chat history."""
    requests = materialize(consumer_requests(chat_turns))
    turns = requests.select("query_id", "conv_id", "turn", "text", "question")
    contexts = answerer.contexts(turns, semantic_search(requests, corpora))
    fallback_reply = when(size("source_ids") == 0, render_template(NO_MATCH_REPLY))
    return answerer.answer(
        contexts.withColumn("no_match_reply", fallback_reply), "no_match_reply"
    )


def owner_answers(
    prompts: DataFrame, businesses: DataFrame, corpora: Corpora, answerer: Answerer
) -> DataFrame:
    """Answer owners from their own business's reviews, quoting the top hits as ``evidence``."""
    requests = materialize(owner_requests(prompts, businesses))
    questions = requests.select("query_id", "prompt_id", "question")
    contexts = answerer.contexts(questions, semantic_search(requests, corpora))
    quotes = transform(
        F.slice("sources", 1, OWNER_QUOTES),
        lambda source: excerpt(source["document_text"], OWNER_QUOTE_WIDTH),
    )
    return answerer.answer(contexts.withColumn("evidence", quotes))


def summarize_businesses(
    businesses: DataFrame, evidence: DataFrame, reviews: DataFrame, answerer: Answerer
) -> DataFrame:
    """Summarize each business from the reviews selected by `summary_evidence`.

    ``praised_topics``, ``criticized_topics`` and ``topics_to_improve`` come from counts, not from
    the generator. They are included in the question and stored with the answer.
    """
    evidence = materialize(evidence).withColumnRenamed("business_id", "query_id")
    is_positive = col("sentiment") == POSITIVE
    topic_filters = {
        "praised_topics": is_positive,
        "criticized_topics": ~is_positive,
        "topics_to_improve": ~is_positive & col("is_weakness"),
    }
    topics = evidence.groupBy("query_id").agg(
        *[
            collect_ranked_list(when(cond, col("topic"))).alias(name)
            for name, cond in topic_filters.items()
        ]
    )
    questions = (
        businesses.selectExpr("business_id AS query_id", "name AS business_name")
        .join(topics, "query_id", "left")
        .select("query_id", "business_name", *map(or_empty, topic_filters))
        .withColumn("question", render_template(SUMMARY_QUESTION))
    )
    review_ids = broadcast_if_small(evidence.select("review_id"), evidence.count())
    evidence_reviews = distinct_reviews(
        reviews.join(review_ids, "review_id", "left_semi")
    )
    ranked_reviews = evidence_reviews.join(
        evidence["query_id", "rank", "review_id"], "review_id"
    )
    documents = review_documents(ranked_reviews, businesses, keep=["query_id", "rank"])
    return answerer.answer(
        answerer.contexts(questions, select_hit_columns(documents, "query_id", "rank"))
    )
