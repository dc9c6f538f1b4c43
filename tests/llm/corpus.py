"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = (
    "row row_key text_key id key size node high low part bucket position copies found"
    " target weight _salt _range _group a.b `c`"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a DataFrame, adding a literal column for each of `CLASHING_NAMES` and a map column."""
    extra_cols = [lit("extra").alias(name) for name in CLASHING_NAMES]
    tags = create_map(lit("kind"), lit("test")).alias("tags")
    return make_df(spark, schema, rows).select("*", *extra_cols, tags)


def sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders document ids ascending, nulls last."""
    return float("inf") if doc_id is None else doc_id


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def normalized_words(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def blank_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all word n-grams of length `size`."""
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
