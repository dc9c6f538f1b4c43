"""Group rare spelling variants under much more frequent words at edit distance 1.

The vocabulary is split into shards, and a task searches each one with a `PositionIndex`. By the
pigeonhole principle, a single edit leaves either the first or the second half of the shorter word
unchanged. Words are therefore bucketed by length and by each half, so no pair is lost across
shards. Oversized buckets are split recursively on the halves of the part their key does not cover.
"""

import math
import string
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from townvoice.llm import arrays
from townvoice.llm.position_index import PositionIndex
from townvoice.llm.rows import text_or_empty
from townvoice.operators.distribution import lookup_join, task_count
from townvoice.sources.workspace import materialize

LATIN_LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
SHARD_WORDS = 1024


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least `min_length` `letters`.

    Only ASCII letters are lowercased. Null or empty text produces no rows.
    """
    tokens = regexp_extract_all(
        text_or_empty(), lit(f"[{letters}]{{{max(min_length, 1):d},}}+"), 0
    )
    token = col("word")
    ascii_lower = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == length(token), F.lower(token)).otherwise(
        ascii_lower
    )
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn("word", word)


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two, extending each bucket key by one half of the uncovered letters.

    An entry buckets a ``word`` with candidates that share its first ``head`` and last ``tail``
    letters, where the shorter word of the pair has ``size`` letters.
    """
    half = "int((size - head - tail) div 2)"
    split_expr = (
        f"stack(2, head + {half}, tail, head, size - head - {half}) AS (head, tail)"
    )
    bucket = xxhash64("size", "head", left("word", "head"), right("word", "tail"))
    return entries.selectExpr("word", "size", split_expr).withColumn("bucket", bucket)


def _bucket_words(words: DataFrame, shard_words: int) -> DataFrame:
    """Split words into buckets until each has at most `shard_words` words or one uncovered letter."""
    sizes = explode(array(length("word"), length("word") - 1)).alias("size")
    empty_affixes = [lit(0).alias(name) for name in ("head", "tail")]
    entries = _split_entries(
        words.select("word", sizes, *empty_affixes).filter("size >= 0")
    )
    finalized = []
    while True:
        splittable = entries.filter("size - head - tail > 1").groupBy("bucket").count()
        oversized = materialize(splittable.filter(col("count") > shard_words))
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, entries).select(
                "size", "bucket", "word"
            )
        flagged = materialize(lookup_join(entries, oversized, ["bucket"], "word"))
        finalized.append(flagged.filter(isnull("count")).select(entries.columns))
        entries = _split_entries(flagged.filter(isnotnull("count")))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_words: int
) -> Iterator[pa.Array]:
    """Pack sorted rows into shards of about `shard_words` words, in whole buckets of one ``size``."""

    def pack_buckets(rows: pa.RecordBatch) -> Iterator[pa.Array]:
        sizes = rows["size"].to_numpy()
        starts, counts = arrays.find_runs(sizes, rows["bucket"].to_numpy())
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        words = rows["word"].take(arrays.ranges(starts, counts))
        offsets = arrays.sizes_to_offsets(counts)
        for first, num_buckets in zip(
            *arrays.find_runs(sizes[starts], offsets[:-1] // shard_words)
        ):
            yield pc.unique(words[offsets[first] : offsets[first + num_buckets]]).sort()

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = arrays.find_runs(
            rows["size"].to_numpy(), rows["bucket"].to_numpy()
        )[0][-1]
        yield from pack_buckets(rows[:last_start])
        pending = [rows[last_start:]]
    for rows in pending:
        yield from pack_buckets(rows)


def _search(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words in _iter_shards(batches, shard_words):
        for lower, higher in PositionIndex(words).near_pairs():
            yield pa.record_batch(
                {"word": words.take(lower), "other": words.take(higher)}
            )


def find_one_edit_pairs(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Return all pairs ``word < other`` at Levenshtein distance 1, measured in code points.

    `words` must have a unique ``word`` per row and should be materialized. `shard_words` bounds
    how much a task processes at once and does not affect the result.
    """
    return (
        _bucket_words(words, shard_words)
        .repartition(task_count(words), "bucket")
        .sortWithinPartitions("size", "bucket")
        .mapInArrow(partial(_search, shard_words), "word string, other string")
        .distinct()
    )


def _resolve_canonical_forms(forms: DataFrame, ratio: float) -> DataFrame:
    """Resolve each word that has a ``form`` to the root of its chain, using pointer jumping.

    Counts grow by a factor of at least `ratio` per hop, which bounds the chain length.
    """
    max_count_ratio = forms.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    max_depth = math.floor(math.log(max_count_ratio, ratio) + 1e-9)
    roots = forms.select("word", col("form").alias("root"))
    for _ in range(max(max_depth - 1, 0).bit_length()):
        next_hops = lookup_join(roots, roots.toDF("root", "further"), ["root"], "word")
        roots = materialize(
            next_hops.select("word", coalesce("further", "root").alias("root"))
        )
    return roots


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least `min_length` code points and `min_count` occurrences.

    `occurrences` has one ``word`` per row, as returned by `extract_words`; null words and other
    columns are ignored. ``n`` is the word's count and ``n_near`` its number of neighbours at edit
    distance 1. The most frequent neighbour (lexicographically smallest on ties) becomes the word's
    ``form`` if its count ``form_n`` is at least `ratio` times ``n``; otherwise both are null.
    ``root`` is the canonical form reached by following ``form`` transitively.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    is_eligible = (length("word") >= min_length) & (col("n") >= min_count)
    words = materialize(word_counts.filter(is_eligible))

    symmetric_pairs = find_one_edit_pairs(words, shard_words).selectExpr(
        "stack(2, word, other, other, word)"
    )
    sort_key = struct((-col("n")).alias("rarity"), "other")
    neighbours = (
        symmetric_pairs.toDF("word", "other")
        .join(words.toDF("other", "n"), "other")
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(sort_key).alias("best"))
    )
    is_variant = -col("best.rarity") >= col("n") * ratio
    word_forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            when(is_variant, col("best.other")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_variant, -col("best.rarity")).alias("form_n"),
        )
    )
    resolved = word_forms.join(
        _resolve_canonical_forms(word_forms.dropna(subset="form"), ratio),
        "word",
        "left",
    )
    root = coalesce("root", "word").alias("root")
    return resolved.select("word", "form", root, "n", "n_near", "form_n")
