"""Plans that ingest raw data, build gold documents and chunks, and report on the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from townvoice.jobs.gold import build_gold_layer, write_chunks, write_documents
from townvoice.jobs.ingest import ingest_dump, validate_raw_tables
from townvoice.jobs.publication import publish_delivery, read_published
from townvoice.operators import audit, documents
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.schemas import BUSINESS, CORPORA, RAW_TABLE, REVIEW
from townvoice.sources.dumps import count_line_outcomes, parse_dump
from townvoice.sources.stores import get_gold_table

PREVIEW_LENGTH = 5


def _ingest_entity(inputs: PlanInputs, entity: str) -> DataFrame:
    table = inputs.output(RAW_TABLE[entity])
    ingest_dump(inputs["dump_lines"], entity, table, inputs.output("rejected_lines"))
    return table.read()


def ingest_business_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a JSON Lines dump and return the raw business table."""
    return _ingest_entity(PlanInputs(spark, data_dir), BUSINESS)


def ingest_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a JSON Lines dump and return the raw review table."""
    return _ingest_entity(PlanInputs(spark, data_dir), REVIEW)


def dump_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dump lines by ingestion outcome, as a dry run before loading."""
    lines_df = PlanInputs(spark, data_dir)["dump_lines"]
    return audit.per_corpus(
        {c: count_line_outcomes(parse_dump(lines_df, c), c) for c in CORPORA}
    )


def raw_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows that would produce misleading documents, per raw table and rule."""
    inputs = PlanInputs(spark, data_dir)
    failures_table = inputs.output("failing_ids")
    return validate_raw_tables(
        spark, inputs.path("businesses"), inputs.path("reviews"), failures_table
    )


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both gold tables and report the number of rows, documents and characters written."""
    inputs = PlanInputs(spark, data_dir)
    business_path = inputs.path("businesses")
    review_path = inputs.path("reviews")
    return build_gold_layer(
        spark, business_path, review_path, inputs.work_dir, LOAD_TIME
    )


def _build_gold_documents(inputs: PlanInputs, corpus: str) -> DataFrame:
    table = get_gold_table(inputs.spark, inputs.work_dir, corpus)
    write_documents(inputs.documents(corpus), table)
    return table.read()


def gold_business_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the gold business table with searchable text."""
    return _build_gold_documents(PlanInputs(spark, data_dir, checked=True), BUSINESS)


def gold_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back gold reviews with business attributes, sentiment and searchable text."""
    return _build_gold_documents(PlanInputs(spark, data_dir, checked=True), REVIEW)


def delivery_to_published_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a dump into the published tables and return the documents external readers see."""

    def read_published_documents(corpus: str) -> DataFrame:
        published_df = read_published(spark, inputs.work_dir, corpus)
        listing_columns = [
            "business_id",
            "business_name",
            "city",
            "state",
            "primary_category",
        ]
        rating_col = documents.rating_of(published_df)
        return published_df.select(
            "document_id",
            "document_type",
            *listing_columns,
            rating_col,
            "document_text"
        )

    inputs = PlanInputs(spark, data_dir)
    raw_paths = inputs.path("businesses"), inputs.path("reviews")
    build_gold_layer(spark, *raw_paths, inputs.work_dir, LOAD_TIME)
    publish_delivery(
        spark, *raw_paths, inputs.path("dump_lines"), inputs.work_dir, LOAD_TIME
    )
    return read_published_documents(BUSINESS).union(read_published_documents(REVIEW))


def business_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten-line profile text, used as encoder and generator input."""
    return (
        PlanInputs(spark, data_dir)
        .documents(BUSINESS)
        .select("business_id", "document_text")
    )


def preview_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five documents of each corpus for inspection."""

    def preview_corpus(corpus: str) -> DataFrame:
        first_rows_df = (
            inputs.source_rows(corpus).orderBy("document_id").limit(PREVIEW_LENGTH)
        )
        gold_df = inputs.describe(corpus, first_rows_df)
        preview_columns = [
            "business_name",
            "city",
            "state",
            documents.rating_of(gold_df),
            "document_text",
        ]
        return documents.preview_documents(gold_df, preview_columns, PREVIEW_LENGTH)

    inputs = PlanInputs(spark, data_dir)
    return preview_corpus(BUSINESS).union(preview_corpus(REVIEW))


def business_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the table of overlapping business document chunks."""
    inputs = PlanInputs(spark, data_dir)
    return write_chunks(inputs.documents(BUSINESS), BUSINESS, inputs.work_dir).read()


def review_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the table of overlapping review document chunks."""
    inputs = PlanInputs(spark, data_dir)
    return write_chunks(inputs.documents(REVIEW), REVIEW, inputs.work_dir).read()


def _build_length_report(
    inputs: PlanInputs, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    business_lengths_df = audit.document_lengths(inputs.documents(BUSINESS))
    review_lengths_df = audit.review_document_lengths(
        inputs["reviews"], inputs["businesses"]
    )
    return audit.per_corpus(
        {BUSINESS: summarize(business_lengths_df), REVIEW: summarize(review_lengths_df)}
    )


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks per corpus to estimate the encoding workload."""
    return _build_length_report(PlanInputs(spark, data_dir), audit.chunk_stats)


def document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document length quantiles per corpus and category to help choose a chunk size."""
    return _build_length_report(PlanInputs(spark, data_dir), audit.length_quantiles)
