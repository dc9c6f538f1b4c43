"""Column expressions for business listings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    substring_index,
    trim,
)

from townvoice.functions.text import null_if_empty
from townvoice.schemas import DOCUMENT_PREFIX, ID_COLUMN


def document_id(corpus: str) -> Column:
    """Build the document ID from the corpus prefix and the business or review ID."""
    return concat(lit(DOCUMENT_PREFIX[corpus]), ID_COLUMN[corpus]).alias("document_id")


def primary_category() -> Column:
    """Return the first of a listing's comma-separated categories, trimmed."""
    return trim(substring_index("categories", ",", 1)).alias("primary_category")


def town() -> Column:
    """Normalize the city name by trimming and lowercasing it. Empty names become null."""
    return null_if_empty(lower(trim("city"))).alias("town")


def is_open() -> Column:
    """Return true only for listings marked as open."""
    return col("is_open").eqNullSafe(1)


def has_coordinates() -> Column:
    """Return true if latitude and longitude are both non-null and within their valid ranges."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return coalesce(in_range, lit(False))
