"""Dropping lines that many documents share, such as menus and footers, with built-in functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from townvoice.llm.rows import (
    WHITESPACE_CHARS,
    fingerprint,
    doc_id_sort_key,
    text_or_empty,
)
from townvoice.operators.distribution import lookup_join, spread
from townvoice.sources.workspace import materialize


def _line_key(line: Column) -> Column:
    stripped = btrim(line, lit(WHITESPACE_CHARS))
    # `lower` is far quicker than `translate`, but would also change letters beyond ASCII.
    return when(octet_length(line) == length(line), lower(stripped)).otherwise(
        translate(stripped, ascii_uppercase, ascii_lowercase)
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Take shared lines out of ``text``, and add ``n_lines`` (before that) and ``n_dropped``.

    Lines are compared without surrounding blanks and with A to Z in lower case. A line of at least
    `min_length` characters that occurs under at least `min_documents` different ids stays only in
    the document with the smallest of them, as often as it occurs there.

    A null or empty text is one empty line. Rows with the same id, null included, count as one
    document, so repeating a row costs it no lines. Lines are grouped as 128-bit hashes, and
    the occurrences of a very common one are split among tasks. Each text is shuffled at most once,
    to meet the positions that it loses.
    """
    lines = split(text_or_empty(), "\n")
    document = {"id": doc_id_sort_key(), "version": xxhash64(text_or_empty())}
    identity = [value.alias(name) for name, value in document.items()]

    occurrences = materialize(
        spread(docs)
        .select(*identity, transform(lines, _line_key).alias("keys"))
        .select(*document, posexplode_outer("keys").alias("position", "key"))
        .filter(length("key") >= min_length)
        .select(*document, "position", fingerprint(col("key")).alias("line"))
        .select(*document, "position", "line.*")
    )
    shared = (
        occurrences.groupBy("high", "low")
        .agg(count_distinct("id").alias("documents"), F.min("id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    losses = (
        lookup_join(occurrences, shared, ["high", "low"], "id", "inner")
        .filter(col("id") != col("keeper"))
        .groupBy(*document)
        .agg(collect_set("position").alias("dropped"))
    )

    rows = docs.select(struct("*").alias("row"), *identity)
    judged = lookup_join(rows, losses, list(document), "id").select(
        "row",
        split(coalesce("row.text", lit("")), "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned = (
        col("row")
        .withField(
            "text", array_join(transform(kept, lambda at: get("lines", at)), "\n")
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return judged.select(cleaned.alias("row")).select("row.*")
