"""Serve owner portal queries, reading only from the gold directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from townvoice.jobs.gold import open_directory
from townvoice.operators.directory import listed_pages, selected_pages


def _single_row_df(
    spark: SparkSession, id_column: str, **values: str | None
) -> DataFrame:
    columns = {name: lit(value).cast("string") for name, value in values.items()}
    return spark.range(0, 1, 1, 1).toDF(id_column).withColumns(columns)


def to_terms_df(spark: SparkSession, terms: DataFrame | str) -> DataFrame:
    """Wrap a single term in a DataFrame with ``term_id`` and ``term``; pass DataFrames through."""
    return (
        _single_row_df(spark, "term_id", term=terms)
        if isinstance(terms, str)
        else terms
    )


def browse_portal(
    spark: SparkSession, gold_dir: str, terms: DataFrame | str = ""
) -> DataFrame:
    """Search businesses and return each match with its page.

    `terms` is a single term or a DataFrame with ``term_id`` and ``term``. A blank term returns the
    most reviewed businesses.
    """
    return listed_pages(to_terms_df(spark, terms), *open_directory(spark, gold_dir))


def get_pages(spark: SparkSession, gold_dir: str, selections: DataFrame) -> DataFrame:
    """Look up a page per ``prompt_id`` by ``business_id``, falling back to ``business_name``."""
    return selected_pages(selections, *open_directory(spark, gold_dir))


def get_page(
    spark: SparkSession,
    gold_dir: str,
    business_id: str | None = None,
    business_name: str | None = None,
) -> DataFrame:
    """Return the page for `business_id`, or else for all locations named exactly `business_name`."""
    if not business_id and business_name is None:
        raise ValueError("select a page by business_id or by business_name")
    selection = _single_row_df(
        spark, "prompt_id", business_id=business_id, business_name=business_name
    )
    return get_pages(spark, gold_dir, selection).drop("prompt_id")
