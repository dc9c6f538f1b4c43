"""Detect passages from evaluation benchmarks in training documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    ifnull,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    zip_with,
)

from townvoice.llm import arrays
from townvoice.llm.rows import fingerprint, text_or_empty, with_prefix_sums
from townvoice.llm.words import Words, map_texts
from townvoice.llm.wu_manber import WuManber
from townvoice.operators.distribution import lookup_join, spread
from townvoice.sources.workspace import materialize

_MATCHES_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least `min_percent` of its words.

    An n-gram is `window` consecutive words of an item, or all words of a shorter item. Each pass
    over the documents searches for at most `broadcast_bytes` of items, plus one item.
    """

    window: int = 13
    min_percent: float = 5
    broadcast_bytes: int = 8 << 20


class _BenchmarkIndex:
    """Wu-Manber lookup tables for a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.normalized(items["text"].combine_chunks())
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.tables = []
        token_ids = encoded.indices.to_numpy()
        starts, ends = words.windows(window, whole_if_short=True)
        for length in np.unique(ends - starts):
            pattern_ends = ends[ends - starts == length]
            matcher, patterns = WuManber.build(token_ids, pattern_ends, int(length))
            pattern_items = words.owners[pattern_ends - 1][np.argsort(patterns)].astype(
                np.int32
            )
            self.tables.append(
                (matcher, arrays.sizes_to_offsets(np.bincount(patterns)), pattern_items)
            )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.normalized(texts)
        token_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        empty = np.zeros(0, np.int64)
        starts = [empty]
        ends = [empty]
        doc_item_pairs = [empty]
        for matcher, item_offsets, pattern_items in self.tables:
            positions, patterns = matcher.find(token_ids)
            in_same_doc = (
                words.owners[positions] == words.owners[positions + matcher.length - 1]
            )
            positions = positions[in_same_doc]
            patterns = patterns[in_same_doc]
            starts.append(positions)
            ends.append(positions + matcher.length)
            doc_idx, patterns = np.divmod(
                np.unique(words.owners[positions] << 32 | patterns), 1 << 32
            )
            sizes = item_offsets[patterns + 1] - item_offsets[patterns]
            item_idx = pattern_items[arrays.ranges(item_offsets[patterns], sizes)]
            doc_item_pairs.append(np.repeat(doc_idx, sizes) << 32 | item_idx)

        doc_idx, item_idx = np.divmod(
            np.unique(np.concatenate(doc_item_pairs)), 1 << 32
        )
        is_hit = arrays.coverage_mask(
            len(words), np.concatenate(starts), np.concatenate(ends)
        )
        item_ids = arrays.to_list_array(
            self.item_ids.take(item_idx), doc_idx, len(texts)
        )
        return pa.StructArray.from_arrays(
            [words.counts, _hit_spans(words, is_hit), item_ids],
            ["n_words", "hit_spans", "item_ids"],
        )


def _hit_spans(words: Words, is_hit: np.ndarray) -> pa.ListArray:
    hits = np.flatnonzero(is_hit)
    run_starts, sizes = arrays.find_runs(
        hits - np.arange(len(hits)), words.owners[hits]
    )
    doc_idx = words.owners[hits[run_starts]]
    starts = hits[run_starts] - words.bounds[doc_idx]
    spans = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
    return arrays.to_list_array(spans, doc_idx, len(words.counts))


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(with_prefix_sums(items, ["item_id"], offset=item_bytes))
    for start in range(0, total_bytes, chunk_bytes):
        yield with_offsets.filter(
            col("offset").between(start, start + chunk_bytes - 1)
        ).toArrow()


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``hit_spans``, sorting starts and ends to find the gaps."""
    starts, ends = col("starts"), col("ends")

    def has_gap_before(i: Column) -> Column:
        return ifnull(get(starts, i) > get(ends, i - 1), lit(True))

    merged = zip_with(
        F.filter(starts, lambda _, i: has_gap_before(i)),
        F.filter(ends, lambda _, i: has_gap_before(i + 1)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    endpoints = {
        f"{field}s": sort_array(f"hit_spans.{field}") for field in ("start", "end")
    }
    return df.withColumns(endpoints).withColumn("hit_spans", merged).drop(*endpoints)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each ``row`` of `docs` with the `_MATCHES_SCHEMA` fields. Item ids may repeat."""

    def build_match_column(items: pa.Table) -> Column:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(items, rule.window)
        )
        return map_texts(
            lambda texts: broadcast_index.value(texts), _MATCHES_SCHEMA, 4 << 20
        ).alias("found")

    first_col, *extra_cols = map(
        build_match_column, _split_benchmark(benchmark, rule.broadcast_bytes)
    )
    text_key = fingerprint(text_or_empty()).alias("text_key")
    matches = spread(docs).select(
        struct("*").alias("row"), "doc_id", text_key, first_col
    )
    matches = matches.select("row", "doc_id", "text_key", "found.*")
    if not extra_cols:
        return matches

    def find_matching_texts(match_col: Column) -> DataFrame:
        # Spark would push a plain filter below the search and evaluate it twice for every text.
        non_empty = F.filter(
            array(match_col), lambda result: size(result["hit_spans"]) > 0
        )
        chunk_matches = materialize(spread(docs).select(text_key, inline(non_empty)))
        return chunk_matches.dropDuplicates(["text_key"])

    array_cols = ("hit_spans", "item_ids")
    extra_matches = (
        reduce(DataFrame.unionByName, map(find_matching_texts, extra_cols))
        .groupBy("text_key")
        .agg(
            *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
        )
    )
    merged_cols = {
        name: concat(name, coalesce(f"more_{name}", array())) for name in array_cols
    }
    return _merge_spans(
        lookup_join(matches, extra_matches, ["text_key"], "doc_id").withColumns(
            merged_cols
        )
    )


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "reach")))
    n_hit = col("n_hit")
    return (
        _find_matches(docs, benchmark, rule)
        .withColumn("hit_spans", sort_array("hit_spans"))
        .withColumn("item_ids", sort_array(array_distinct(array_compact("item_ids"))))
        .withColumn(
            "n_hit", aggregate("hit_spans", initial, accumulate_coverage)["words"]
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words")),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Locate the items of `benchmark` (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``n_words``, ``hit_spans`` (word index ranges, end exclusive), ``n_hit``
    (the number of words they cover), ``item_ids`` (sorted as strings) and ``contaminated``.
    Words are runs of ASCII letters, digits and non-ASCII characters, ignoring ASCII case.

    Documents are searched map-side with `WuManber`. A benchmark too large to broadcast is
    processed in chunks, with the same result.

    Null text is treated as empty in both tables. Duplicate item ids are listed once. An item with
    a null id contributes hits but is omitted from ``item_ids``.
    """
    columns = ["n_words", "hit_spans", "n_hit", "item_ids", "contaminated"]
    return _flag_contamination(docs, benchmark, rule).select("doc_id", *columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag as contaminated."""
    return (
        _flag_contamination(docs, benchmark, rule)
        .filter(~col("contaminated"))
        .select("row.*")
    )
