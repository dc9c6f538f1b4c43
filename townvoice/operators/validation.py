"""Data quality rules that flag raw rows that would produce misleading documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    greatest,
    inline,
    isnull,
    lit,
    map_filter,
    struct,
    trim,
    zeroifnull,
)

from townvoice.functions.listings import has_coordinates
from townvoice.functions.ratings import MAX_STARS, MIN_STARS
from townvoice.functions.text import is_blank
from townvoice.operators.distribution import lookup_join


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def validate_businesses(businesses: DataFrame) -> DataFrame:
    """Return each listing's ``id`` with one failure count column (0 or 1) per rule."""
    rules = {
        "missing_name": _is_not_true(trim("name") != ""),
        "missing_city": _is_not_true(trim("city") != ""),
        "bad_coordinates": _is_not_true(has_coordinates()),
        "bad_stars": _is_not_true(col("stars").between(MIN_STARS, MAX_STARS)),
    }
    return businesses.select(
        col("business_id").alias("id"),
        *[is_invalid.cast("long").alias(rule) for rule, is_invalid in rules.items()],
    )


def validate_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Like `validate_businesses`, per review ``id``; rows after an id's first are duplicates."""
    known_businesses = businesses.select("business_id", lit(True).alias("listed"))
    reviews_without_text = reviews.withColumn("blank", is_blank("text")).drop("text")
    rules = {
        "unknown_business": _is_not_true(col("listed")),
        "bad_stars": _is_not_true(col("stars").isin(*range(MIN_STARS, MAX_STARS + 1))),
        "missing_date": isnull("date"),
        "empty_text": col("blank"),
    }
    return (
        lookup_join(
            reviews_without_text, known_businesses, ["business_id"], "review_id"
        )
        .groupBy(col("review_id").alias("id"))
        .agg(
            (count("*") - 1).alias("repeated_row"),
            *[count_if(is_invalid).alias(rule) for rule, is_invalid in rules.items()],
        )
    )


def _get_rule_columns(results: DataFrame) -> list[str]:
    return results.drop("id").columns


def failing_ids(results: DataFrame) -> DataFrame:
    """Return the ids that fail any rule, with a ``failures`` map from failed rule to row count."""
    counts = create_map(
        *[item for rule in _get_rule_columns(results) for item in (lit(rule), rule)]
    )
    failures = map_filter(counts, lambda _, row_count: row_count > 0).alias("failures")
    return results.filter(greatest(*_get_rule_columns(results)) > 0).select(
        "id", failures
    )


def count_failures(
    results: DataFrame, failures: DataFrame, total_rows: int
) -> DataFrame:
    """Return one row per ``rule``, with ``failing_rows`` summed from the `failing_ids` output."""
    rule_summaries = [
        struct(
            lit(rule).alias("rule"),
            zeroifnull(F.sum(col("failures")[rule])).alias("failing_rows"),
            lit(total_rows).cast("long").alias("total_rows"),
        )
        for rule in _get_rule_columns(results)
    ]
    return failures.agg(array(*rule_summaries).alias("rules")).select(inline("rules"))
