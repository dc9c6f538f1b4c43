"""Plans that run each streaming job over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array

from townvoice.jobs.owner_pages import OwnerPages
from townvoice.models.encoders import word_encoder
from townvoice.operators.changes import with_change_version
from townvoice.operators.embedding import with_arrays
from townvoice.operators.ranking import or_empty
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.schemas import REVIEW, REVIEWS
from townvoice.sources.stores import get_gold_table, get_vector_store
from townvoice.streaming import dashboard, documents, search
from townvoice.streaming.arrivals import Schedule


def _create_catch_up_schedule(inputs: PlanInputs) -> Schedule:
    return Schedule(f"{inputs.work_dir}/checkpoint")


def stream_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated gold review table from the review stream."""
    inputs = PlanInputs(spark, data_dir)
    gold_table = get_gold_table(spark, inputs.work_dir, REVIEW)
    documents.stream_review_documents(
        inputs.stream("reviews"),
        inputs["businesses"],
        gold_table,
        _create_catch_up_schedule(inputs),
        LOAD_TIME,
    ).awaitTermination()
    return gold_table.read().drop("user_id", "document_type", "last_updated")


def stream_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review vector store from the review stream using the word encoder."""
    inputs = PlanInputs(spark, data_dir)
    store = get_vector_store(spark, inputs.work_dir, REVIEW)
    reviews = inputs.stream("reviews")
    businesses = inputs["businesses"]
    documents.stream_review_vectors(
        reviews,
        businesses,
        store,
        word_encoder(),
        _create_catch_up_schedule(inputs),
        LOAD_TIME,
    ).awaitTermination()
    return with_arrays(
        store.read().select("document_id", "business_id", "sentiment", "embedding")
    )


def stream_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream and return each stored review with its last applied change ID."""
    inputs = PlanInputs(spark, data_dir)
    reviews = inputs.output("reviews", ("review_id",))
    reviews.replace(reviews.arrange(with_change_version(inputs["reviews"].distinct())))
    changes = inputs.stream("review_changes")
    documents.stream_review_changes(
        changes, reviews, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    return reviews.read().select(*REVIEWS.names, "change_id")


def stream_business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's KPIs from the review stream."""
    inputs = PlanInputs(spark, data_dir)
    kpis = inputs.output("business_kpis", dashboard.KPI_KEY)
    dashboard.stream_business_kpis(
        inputs.stream("reviews"), kpis, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    return kpis.read()


def stream_recent_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's latest positive and negative reviews from the review stream."""
    inputs = PlanInputs(spark, data_dir)
    reviews = inputs.stream("reviews")
    feedback = inputs.output("recent_feedback", dashboard.FEEDBACK_KEY)
    dashboard.stream_recent_feedback(
        reviews, feedback, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    return feedback.read().select(
        *dashboard.FEEDBACK_KEY, "review_id", "stars", "review_date"
    )


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the review stream and return each business's weeks dominated by negative reviews."""
    inputs = PlanInputs(spark, data_dir)
    reviews = inputs.stream("reviews")
    alerts = inputs.output("complaint_alerts", dashboard.ALERT_KEY)
    dashboard.stream_complaint_alerts(
        reviews, alerts, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    return alerts.read()


def stream_owner_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both CDC streams and return each owner page with its matching lookup term IDs."""
    inputs = PlanInputs(spark, data_dir)
    page_store = OwnerPages(spark, inputs.work_dir)
    page_store.build(inputs["businesses"], inputs["reviews"])
    change_streams = inputs.stream("business_changes"), inputs.stream("review_changes")
    dashboard.stream_owner_pages(
        *change_streams, page_store, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    term_ids = sort_array(collect_list("term_id")).alias("term_ids")
    pages = page_store.pages.read()
    term_matches = page_store.find(inputs["lookup_terms"])
    pages_with_terms = pages.join(
        term_matches.groupBy("business_id").agg(term_ids), "business_id", "left"
    )
    return pages_with_terms.select(*pages.columns, or_empty("term_ids"))


def stream_chat_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search query for each user turn in the chat stream."""
    inputs = PlanInputs(spark, data_dir)
    turns = inputs.stream("chat_turns")
    questions = inputs.output("questions", search.QUESTION_KEY)
    search.stream_chat_questions(
        turns, questions, _create_catch_up_schedule(inputs)
    ).awaitTermination()
    return questions.read().drop("text")


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the search request stream and return the logged hits."""
    inputs = PlanInputs(spark, data_dir)
    results = inputs.output("search_log", search.RESULT_KEY)
    search.stream_search_requests(
        inputs.stream("search_requests"),
        inputs.indexed_corpora(),
        results,
        _create_catch_up_schedule(inputs),
    ).awaitTermination()
    return results.read()


def stream_saved_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream of newly indexed review embeddings against saved searches."""
    inputs = PlanInputs(spark, data_dir)
    matches = inputs.output("saved_search_matches", search.MATCH_KEY)
    search.stream_saved_search_matches(
        inputs.stream("review_vectors"),
        inputs["search_requests"],
        matches,
        _create_catch_up_schedule(inputs),
    ).awaitTermination()
    return matches.read()
