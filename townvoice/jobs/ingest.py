"""Ingest deliveries and validate the raw tables before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, isnull

from townvoice.operators.audit import stack
from townvoice.operators.ranking import top_n
from townvoice.operators.validation import (
    validate_businesses,
    validate_reviews,
    count_failures,
    failing_ids,
)
from townvoice.schemas import BUSINESSES, ID_COLUMN, REVIEWS
from townvoice.sources.dumps import parse_dump
from townvoice.sources.raw import read_layer
from townvoice.sources.tables import Table
from townvoice.sources.workspace import materialize


def split_accepted_rejected(
    lines: DataFrame, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Return an entity's latest accepted row per id, and its rejected lines with a ``reason``."""
    parsed = materialize(parse_dump(lines, entity))
    accepted = parsed.filter(isnull("reason")).drop("reason", "line")
    latest = top_n(accepted, [ID_COLUMN[entity]], [desc("line_id")], 1).drop("rank")
    return latest, parsed.filter(isnotnull("reason")).select(
        "line_id", "reason", "line"
    )


def ingest_dump(lines: DataFrame, entity: str, table: Table, quarantine: Table) -> None:
    """Overwrite `table` with an entity's rows from a delivery, keeping the last row per id.

    Rejected lines are written to `quarantine` with their reason instead of being silently dropped.
    """
    accepted, rejected = split_accepted_rejected(lines, entity)
    quarantine.replace(rejected)
    table.replace(accepted)


def validate_raw_tables(
    spark: SparkSession, business_path: str, review_path: str, failures_table: Table
) -> DataFrame:
    """Validate the schema and rows of both raw tables; return failure counts per table and rule.

    Writes the ids of failing rows to `failures_table`, along with the rules they violate.
    """
    businesses = read_layer(spark, business_path, BUSINESSES)
    reviews = read_layer(spark, review_path, REVIEWS)
    row_counts = {"businesses": businesses.count(), "reviews": reviews.count()}
    results = {
        "businesses": validate_businesses(businesses),
        "reviews": validate_reviews(reviews, businesses),
    }
    failures_by_table = {name: failing_ids(df) for name, df in results.items()}
    failures_table.replace(stack(failures_by_table, "table_name"))
    failures = failures_table.read()
    reports = {
        name: count_failures(
            df, failures.filter(col("table_name") == name), row_counts[name]
        )
        for name, df in results.items()
    }
    return stack(reports, "table_name")
