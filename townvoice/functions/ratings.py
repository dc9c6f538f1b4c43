"""Column expressions for star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    greatest,
    least,
    lit,
    repeat,
    rpad,
    try_divide,
    when,
)

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
SENTIMENTS = (POSITIVE, NEUTRAL, NEGATIVE)

MIN_STARS = 1
MIDDLE_STARS = 3
MAX_STARS = 5


def sentiment(stars_column: str = "stars") -> Column:
    """Label 4+ stars positive, exactly 3 neutral and the rest negative (including null and 3.5)."""
    rating = col(stars_column)
    return when(rating >= 4, POSITIVE).when(rating == 3, NEUTRAL).otherwise(NEGATIVE)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def round_stars(rating: Column | str) -> Column:
    """Round a rating to an integer, half to even: 2.5 becomes 2, and 3.5 and 4.5 become 4."""
    return bround(rating).try_cast("int")


def star_bar(filled_count: Column) -> Column:
    """Render five stars with the first `filled_count` filled in."""
    return rpad(repeat(lit("★"), filled_count), MAX_STARS, "☆")


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 on nulls or division by zero."""
    return coalesce(try_divide(col(numerator) * 100.0, col(denominator)), lit(0.0))
