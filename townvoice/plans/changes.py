"""Plans that apply the business and review change feeds to stored documents, vectors and answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from townvoice.jobs.answers import Answerer, answer_questions, refresh_answers
from townvoice.jobs.changes import (
    apply_changes,
    apply_changes_to_stores,
    fan_out_listing_changes,
    upsert_business_documents,
    upsert_review_documents,
)
from townvoice.jobs.gold import open_directory
from townvoice.jobs.portal import browse_portal
from townvoice.jobs.search import text_search
from townvoice.jobs.vectors import (
    build_vector_store,
    build_vector_stores,
    open_indexed_gold,
    refresh_vector_store,
)
from townvoice.models.encoders import word_encoder
from townvoice.operators.changes import CHANGE_VERSION_COLUMNS
from townvoice.operators.directory import search_businesses
from townvoice.operators.distribution import lookup_join
from townvoice.operators.documents import as_listings, distinct_reviews
from townvoice.operators.embedding import with_arrays
from townvoice.operators.kpis import business_dashboard
from townvoice.operators.search_variants import format_hits
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.schemas import BUSINESS, REVIEW
from townvoice.settings import get_generator
from townvoice.sources.stores import get_gold_table, get_vector_store
from townvoice.sources.tables import Table
from townvoice.sources.workspace import materialize


def _build_deduplicated_review_table(inputs: PlanInputs) -> Table:
    gold_table = get_gold_table(inputs.spark, inputs.work_dir, REVIEW)
    gold_table.replace(
        gold_table.arrange(inputs.describe(REVIEW, distinct_reviews(inputs["reviews"])))
    )
    return gold_table


def business_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge listing inserts, updates and deletes into the gold business table and return it."""
    inputs = PlanInputs(spark, data_dir)
    gold_table = inputs.stored_documents(BUSINESS)
    upsert_business_documents(gold_table, inputs["business_changes"], LOAD_TIME)
    return gold_table.read().select(
        "business_id",
        "business_name",
        "city",
        "state",
        "primary_category",
        "business_rating",
        "is_open",
        "document_text",
        "change_id",
    )


def review_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge review inserts, updates and deletes into the gold review table and return it."""
    inputs = PlanInputs(spark, data_dir)
    gold_table = _build_deduplicated_review_table(inputs)
    upsert_review_documents(
        gold_table, inputs["review_changes"], inputs["businesses"], LOAD_TIME
    )
    return gold_table.read().select(
        "review_id",
        "document_id",
        "business_id",
        "business_name",
        "review_date",
        "stars",
        "sentiment",
        "review_length",
        "document_text",
        "change_id",
    )


def listing_change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate listing changes to review documents and return the rewritten rows."""
    inputs = PlanInputs(spark, data_dir)
    return fan_out_listing_changes(
        inputs.stored_documents(REVIEW), inputs["business_changes"]
    ).select(
        "review_id",
        "business_id",
        "old_business_name",
        "business_name",
        "city",
        "state",
        "primary_category",
        "document_text",
    )


def _read_change_feeds(inputs: PlanInputs) -> tuple[DataFrame, DataFrame]:
    return inputs["business_changes"], inputs["review_changes"]


def _write_gold_tables(inputs: PlanInputs) -> str:
    inputs.stored_documents(BUSINESS)
    _build_deduplicated_review_table(inputs)
    return inputs.work_dir


def _build_updated_gold_tables(inputs: PlanInputs) -> str:
    gold_dir = _write_gold_tables(inputs)
    apply_changes(gold_dir, *_read_change_feeds(inputs), LOAD_TIME)
    return gold_dir


def gold_layer_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change feeds and return the gold review table with updated listing attributes."""
    gold_table = get_gold_table(
        spark, _build_updated_gold_tables(PlanInputs(spark, data_dir)), REVIEW
    )
    return gold_table.read().drop(*CHANGE_VERSION_COLUMNS)


def updated_business_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both change feeds to the gold tables and return each business's profile and KPIs."""
    return business_dashboard(
        *open_directory(spark, _build_updated_gold_tables(PlanInputs(spark, data_dir)))
    )


def updated_business_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply business changes to the gold table and return the selector matches per search term."""
    inputs = PlanInputs(spark, data_dir)
    gold_table = inputs.stored_documents(BUSINESS)
    upsert_business_documents(gold_table, inputs["business_changes"], LOAD_TIME)
    return search_businesses(as_listings(gold_table.read()), inputs["lookup_terms"])


def gold_owner_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's selector matches and their dashboards from the updated gold tables."""
    inputs = PlanInputs(spark, data_dir)
    return browse_portal(
        spark, _build_updated_gold_tables(inputs), inputs["lookup_terms"]
    )


def vector_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply review changes to the store and return the inserted, updated and deleted vectors."""
    inputs = PlanInputs(spark, data_dir)
    encoder = word_encoder()
    gold_table = _build_deduplicated_review_table(inputs)
    store = get_vector_store(spark, inputs.work_dir, REVIEW)
    build_vector_store(gold_table, store, encoder)
    upsert_review_documents(
        gold_table, inputs["review_changes"], inputs["businesses"], LOAD_TIME
    )
    changes_df = refresh_vector_store(gold_table, store, encoder).filter(
        col("action") != "relabel"
    )
    return with_arrays(changes_df.select("document_id", "action", "embedding"))


def refreshed_store_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the vector stores after applying both change feeds, flagging ``reencoded`` hits."""
    inputs = PlanInputs(spark, data_dir)
    encoder = word_encoder()
    gold_dir = _write_gold_tables(inputs)
    store_dir = f"{inputs.work_dir}/stores"
    build_vector_stores(spark, gold_dir, store_dir, encoder)
    reencoded_df = apply_changes_to_stores(
        gold_dir, store_dir, *_read_change_feeds(inputs), encoder, LOAD_TIME
    )
    hits_df = text_search(spark, inputs["search_requests"], store_dir, encoder)
    detail_columns = [
        "city",
        "state",
        "primary_category",
        "rating",
        "price_range",
        "sentiment",
    ]
    formatted_df = materialize(format_hits(hits_df, *detail_columns))
    flags_df = reencoded_df.withColumn("reencoded", lit(True))
    joined_df = lookup_join(formatted_df, flags_df, ["document_id"], "query_id")
    return joined_df.select(
        *formatted_df.columns, isnotnull("reencoded").alias("reencoded")
    )


def answer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's stored answer before and after applying both change feeds."""
    inputs = PlanInputs(spark, data_dir)
    requests_df = inputs["search_requests"]
    answerer = Answerer(spark, f"{inputs.work_dir}/answers", get_generator(spark))
    answer_questions(requests_df, inputs.indexed_corpora(), answerer)
    corpora = open_indexed_gold(
        _build_updated_gold_tables(inputs),
        inputs.vectors(BUSINESS),
        inputs.vectors(REVIEW),
    )
    return refresh_answers(requests_df, corpora, answerer).select(
        "query_id",
        "source_ids",
        "dropped_ids",
        "context",
        "regenerated",
        "old_answer",
        "answer",
    )
