"""Ingest JSON Lines deliveries and publish gold tables for downstream teams.

The raw directories are owned by upstream systems and treated as read-only. Delivered rows are
stored in the output directory, alongside the gold tables::

    business_documents, review_documents      published tables, as plain Parquet files
    delivered_businesses, delivered_reviews   latest delivered row per id
    rejected_lines                            all rejected lines, with the reason
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit

from townvoice.jobs.changes import CDC_METADATA_COLUMNS
from townvoice.jobs.gold import report_rows, write_documents
from townvoice.jobs.ingest import split_accepted_rejected
from townvoice.operators.distribution import lookup_join
from townvoice.operators.documents import (
    as_listings,
    as_reviews,
    business_documents,
    review_documents,
)
from townvoice.schemas import BUSINESS, CORPORA, ID_COLUMN, RAW_TABLE, REVIEW, TABLES
from townvoice.sources.files import PARQUET_GLOB
from townvoice.sources.raw import read_layer
from townvoice.sources.stores import get_gold_table
from townvoice.sources.tables import Table


def rejected_lines(spark: SparkSession, gold_dir: str) -> Table:
    """Return the table of all rejected lines, each with its ``delivery`` and ``reason``."""
    return Table(spark, f"{gold_dir}/rejected_lines", ("delivery", "line_id"))


def _delivery_table(spark: SparkSession, gold_dir: str, entity: str) -> Table:
    return Table(
        spark, f"{gold_dir}/delivered_{RAW_TABLE[entity]}", (ID_COLUMN[entity],)
    )


def _ingest_delivery(lines: DataFrame, delivery_path: str, gold_dir: str) -> None:
    """Upsert a delivery's accepted rows into the delivery tables and quarantine rejected lines."""
    spark = lines.sparkSession
    is_known_entity = ifnull(col("entity").isin(*CORPORA), lit(False))
    all_rejected = lines.filter(~is_known_entity).withColumn(
        "reason", lit("unknown_entity")
    )
    for entity in CORPORA:
        accepted, rejected = split_accepted_rejected(lines, entity)
        _delivery_table(spark, gold_dir, entity).merge(accepted)
        all_rejected = all_rejected.unionByName(
            rejected.withColumn("entity", lit(entity))
        )
    quarantine = rejected_lines(spark, gold_dir)
    quarantine.merge(all_rejected.withColumn("delivery", lit(delivery_path)))
    report_rows(quarantine)


def _merge_raw_and_delivered(raw: DataFrame, delivery_table: Table) -> DataFrame:
    """Union delivered rows with raw rows whose id was not delivered, keeping raw duplicates."""
    (key,), delivered = delivery_table.key, delivery_table.read()
    raw_only = lookup_join(raw, delivered.select(key), [key], key, "left_anti")
    return raw_only.unionByName(delivered.select(raw.columns))


def _publish(
    documents: DataFrame,
    gold: Table,
    refresh_cdc_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Overwrite a gold table with `documents`, preserving rows and tombstones from change feeds."""
    if gold.exists() and "change_id" in gold.read().columns:
        cdc_rows = gold.read(with_deleted=True).dropna(subset="change_id")
        cdc_ids = cdc_rows.select("document_id")
        non_cdc_rows = lookup_join(
            documents, cdc_ids, ["document_id"], "document_id", "left_anti"
        )
        documents = non_cdc_rows.unionByName(
            refresh_cdc_rows(cdc_rows), allowMissingColumns=True
        )
    return write_documents(documents, gold)


def publish_delivery(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    delivery_path: str,
    gold_dir: str,
    as_of: datetime | None = None,
) -> dict[str, int]:
    """Publish gold tables from the raw data and all deliveries so far; return their row counts.

    A delivered row replaces all raw and previously delivered rows with the same id, and every
    review is enriched from the resulting listings. Published tables are overwritten at the same
    paths, preserving updates and deletes from change feeds. All inputs are validated before
    anything is written. The job is idempotent and can be rerun after a partial or completed run.
    """
    as_of = as_of or datetime.now(UTC)
    businesses = read_layer(spark, business_path, TABLES["businesses"])
    reviews = read_layer(spark, review_path, TABLES["reviews"])
    _ingest_delivery(
        read_layer(spark, delivery_path, TABLES["dump_lines"]), delivery_path, gold_dir
    )
    businesses = _merge_raw_and_delivered(
        businesses, _delivery_table(spark, gold_dir, BUSINESS)
    )
    reviews = _merge_raw_and_delivered(
        reviews, _delivery_table(spark, gold_dir, REVIEW)
    )
    gold = {corpus: get_gold_table(spark, gold_dir, corpus) for corpus in CORPORA}
    business_count = _publish(business_documents(businesses, as_of), gold[BUSINESS])
    listings = as_listings(gold[BUSINESS].read())

    def enrich_reviews(cdc_rows: DataFrame) -> DataFrame:
        return review_documents(
            as_reviews(cdc_rows, CDC_METADATA_COLUMNS),
            listings,
            as_of,
            CDC_METADATA_COLUMNS,
        )

    review_count = _publish(
        review_documents(reviews, listings, as_of), gold[REVIEW], enrich_reviews
    )
    return {BUSINESS: business_count, REVIEW: review_count}


def read_published(spark: SparkSession, gold_dir: str, corpus: str) -> DataFrame:
    """Read a gold table as an external consumer would, using only its directory's Parquet files."""
    table_path = get_gold_table(spark, gold_dir, corpus).path
    return spark.read.parquet(table_path, pathGlobFilter=PARQUET_GLOB)
