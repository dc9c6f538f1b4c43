"""Exact BM25 search of a corpus for a table of queries.

Documents are hash-partitioned into shards and tokenized once, giving each shard a sequence of
materialized `Segment`s. Each task keeps a shard's segments compressed in memory and processes the
queries in groups of bounded size. Scoring uses corpus-wide document frequencies and mean document
length, so merging the per-shard results gives the exact global top k.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from townvoice.llm import arrays
from townvoice.llm.block_max_wand import BLOCK_DOCUMENTS, InvertedIndex, QueryBatch
from townvoice.llm.rows import MAX_DOC_ID, doc_id_sort_key, text_or_empty
from townvoice.llm.segments import Segment, postings
from townvoice.llm.words import BATCH_BYTES, Words, text_batch_slices
from townvoice.operators.distribution import spread, task_slots
from townvoice.operators.ranking import top_n
from townvoice.sources.workspace import materialize

# Row kinds, in the order a task reads them.
_SEGMENT, _TERM, _QUERY = range(3)
_BEFORE_ALL_GROUPS = -1
_SEGMENTS_SCHEMA = "shard int, id long, text binary"
_HITS_SCHEMA = "query_id long, version long, doc_id long, score double"

_SEGMENT_BYTES = 4 << 20
# Each query has a fixed per-block overhead that takes thousands of documents to amortize.
_INDEX_BYTES = 4 << 20
_INDEX_SEGMENTS = 8
_BATCH_BYTES = 3 << 20
_BATCH_QUERIES = 1024
_HIT_BYTES = 16


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (`k1`) and document length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. None of them affects the result.

    `cluster_by` names columns of both tables, such as language or site, that group texts with
    similar vocabulary. Clustering on them allows whole blocks to be skipped.
    """

    cluster_by: Sequence[str] = ()
    shard_bytes: int = 512 << 20
    group_bytes: int = 64 << 20
    block_documents: int = BLOCK_DOCUMENTS


def _split_by_keys(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch into runs of consecutive rows with equal values in `columns`."""
    for batch in batches:
        for start, size in zip(
            *arrays.find_runs(*(batch[name].to_numpy() for name in columns))
        ):
            yield batch[start : start + size]


def _group_batches_by(column: str, batches: Iterator[pa.RecordBatch]) -> groupby:
    return groupby(batches, lambda batch: batch[column][0].as_py())


def _segments(
    most_texts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment_id, rows in enumerate(
        _rebatch(_split_by_keys(batches, "shard"), _SEGMENT_BYTES, most_texts)
    ):
        packed = Segment.of(rows["id"].to_numpy(), rows["text"]).pack()
        yield pa.record_batch(
            {"shard": rows["shard"][:1], "id": [segment_id], "text": [packed]}
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            Segment.unpack(packed.as_py()).statistics() for packed in batch["text"]
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch(batches, 2 * BATCH_BYTES):
        words = Words.normalized(rows["text"])
        encoded = words.spellings().dictionary_encode()
        groups = rows["group"].to_numpy()[words.owners]
        term_ids, groups, _ = postings(encoded.indices.to_numpy(), groups)
        terms = encoded.dictionary.take(term_ids).cast(pa.binary())
        yield pa.record_batch({"term": terms, "group": groups})


@dataclass(frozen=True)
class _ShardSearch:
    """Per-partition search that reads a shard's segments, then each group's terms and queries.

    Segments are unpacked and searched a few at a time, and thresholds carry over between them.
    """

    k: int
    bm25: Bm25Params
    block_documents: int
    documents: int
    mean_length: float

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in _group_batches_by(
            "shard", _split_by_keys(batches, "shard", "group", "kind")
        ):
            segments = []
            for group, group_batches in _group_batches_by("group", shard_batches):
                if group == _BEFORE_ALL_GROUPS:
                    segments = [
                        packed
                        for batch in group_batches
                        for packed in batch["text"].to_pylist()
                    ]
                else:
                    yield from self._search(segments, group_batches)

    def _search(
        self, segments: list[bytes], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array([], pa.large_binary())
        idf = np.zeros(0)
        query_batches: list[tuple[pa.RecordBatch, QueryBatch]] = []

        for kind, kind_batches in _group_batches_by("kind", batches):
            if kind == _TERM:
                rows = pa.concat_batches(
                    [batch.select(["text", "id"]) for batch in kind_batches]
                )
                vocabulary = rows["text"].cast(pa.large_binary())
                doc_freqs = rows["id"].to_numpy()
                idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
            else:
                for rows in _rebatch(kind_batches, _BATCH_BYTES, _BATCH_QUERIES):
                    row_idx = np.arange(len(rows))
                    terms, query_idx, _ = Segment.of(row_idx, rows["text"]).postings_of(
                        vocabulary
                    )
                    query_keys = rows.select(["id", "version"]).take(row_idx)
                    query_batches.append(
                        (query_keys, QueryBatch(len(rows), query_idx, terms, self.k))
                    )

        for segment_batch in _batch_segments(segments):
            index = self._index(segment_batch, vocabulary, idf)
            for _, queries in query_batches:
                queries.search(index)
            del index

        for query_keys, queries in query_batches:
            query_idx, ids, scores = queries.hits()
            columns = [*query_keys.take(query_idx).columns, ids, scores]
            yield pa.record_batch(columns, ["query_id", "version", "doc_id", "score"])

    def _index(
        self, segments: list[bytes], vocabulary: pa.Array, idf: np.ndarray
    ) -> InvertedIndex:
        k1, b = self.bm25.k1, self.bm25.b
        ids, posting_arrays = [], []
        for segment in map(Segment.unpack, segments):
            terms, doc_idx, term_freqs = segment.postings_of(vocabulary)
            length_norm = k1 * (1 - b + b * segment.lengths / self.mean_length)
            impacts = (
                idf[terms] * term_freqs * (k1 + 1) / (term_freqs + length_norm[doc_idx])
            )
            posting_arrays.append(
                (terms, (doc_idx + sum(map(len, ids))).astype(np.int32), impacts)
            )
            ids.append(segment.ids)
        pa.default_memory_pool().release_unused()
        posting_arrays = [np.concatenate(column) for column in zip(*posting_arrays)]
        by_term = np.argsort(posting_arrays[0], kind="stable")
        posting_arrays = [column[by_term] for column in posting_arrays]
        return InvertedIndex.build(
            np.concatenate(ids), *posting_arrays, self.block_documents
        )


def _batch_segments(segments: list[bytes]) -> Iterator[list[bytes]]:
    """Group consecutive packed segments into batches that each fit in one index."""
    batch, batch_bytes = [], 0
    for packed in segments:
        if batch and (
            batch_bytes + len(packed) > _INDEX_BYTES or len(batch) == _INDEX_SEGMENTS
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(packed)
        batch_bytes += len(packed)
    if batch:
        yield batch


def _rebatch(
    batches: Iterator[pa.RecordBatch], size: int, count: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `count` rows and about `size` bytes of text."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"], size):
            for start in range(row_slice.start, row_slice.stop, count):
                yield batch[start : min(start + count, row_slice.stop)]


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size; the JVM and Python each hold a few copies per batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, _SEGMENT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def bm25_top_k(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return the top `k` documents for each query in `queries` (integer ``query_id``, ``text``).

    The result has ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``; ties go to the smaller
    id. Terms are runs of ASCII letters, digits and non-ASCII characters, ignoring ASCII case.
    Each distinct query term counts once. A term that occurs in n of the N rows of `docs` has IDF
    ``ln(1 + (N - n + 0.5) / (n + 0.5))``.

    A hit shares at least one term with its query, so null or empty texts never match. A duplicate
    document can be returned once per row, while duplicate queries are deduplicated. Queries with
    the same id but different text are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    text = text_or_empty().cast("binary").alias("text")
    cluster = xxhash64(lit(0), *layout.cluster_by).alias("cluster")
    corpus = docs.select(doc_id_sort_key().alias("id"), text, cluster)
    unique_queries = materialize(
        queries.select(col("query_id").cast("long").alias("id"), text, cluster)
        .withColumn("version", xxhash64("text"))
        .dropDuplicates(["id", "version"])
    )
    text_bytes = octet_length("text").cast("long")
    num_docs, corpus_bytes = corpus.agg(
        F.count("*"), F.sum(text_bytes + _HIT_BYTES)
    ).first()
    (query_bytes,) = unique_queries.agg(F.sum(text_bytes + k * _HIT_BYTES)).first()
    num_groups = math.ceil((query_bytes or 1) / layout.group_bytes)
    num_shards = math.ceil((corpus_bytes or 1) / layout.shard_bytes)
    num_shards = max(num_shards, 2 * task_slots(docs.sparkSession))

    # Salt the hash with the input partition id so that even duplicate rows spread across shards.
    shard = pmod(xxhash64("id", "text", spark_partition_id()), lit(num_shards)).cast(
        "int"
    )
    with _limit_arrow_batch_size(docs.sparkSession):
        segments = materialize(
            corpus.withColumn("shard", shard)
            .repartitionById(num_shards, "shard")
            # Long documents tend to score high, so reading them first raises thresholds early.
            .sortWithinPartitions("shard", "cluster", text_bytes.desc())
            .mapInArrow(
                partial(_segments, 64 * layout.block_documents), _SEGMENTS_SCHEMA
            )
        )
        term_stats = materialize(
            segments.mapInArrow(_count_terms, "term binary, texts long, words long")
            .groupBy("term")
            .agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"))
        )
    (total_words,) = term_stats.agg(F.sum("words")).first()

    unique_queries = unique_queries.withColumn(
        "group", pmod(xxhash64("id", "version"), lit(num_groups))
    )
    terms = (
        unique_queries.select("text", "group")
        .mapInArrow(_extract_query_terms, "term binary, group long")
        .distinct()
        .join(term_stats, "term")
        .select(col("texts").alias("id"), col("term").alias("text"), "group")
    )
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    tagged_inputs = [
        segments.withColumns({"kind": lit(_SEGMENT), "group": lit(_BEFORE_ALL_GROUPS)}),
        terms.withColumns({"kind": lit(_TERM), "shard": all_shards}),
        unique_queries.withColumns({"kind": lit(_QUERY), "shard": all_shards}),
    ]
    mean_length = (total_words or 1) / (num_docs or 1)
    search = _ShardSearch(k, bm25, layout.block_documents, num_docs, mean_length)
    is_query = col("kind") == _QUERY
    local_hits = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_inputs)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(
            "shard", "group", "kind", "cluster", when(is_query, -text_bytes), "id"
        )
        .mapInArrow(search.__call__, _HITS_SCHEMA)
    )
    with _limit_arrow_batch_size(docs.sparkSession):
        local_hits = materialize(local_hits)
    rank_order = [desc("score"), "doc_id"]
    top_hits = top_n(
        local_hits, ["query_id", "version"], rank_order, k, cut_by_tasks=num_shards
    )
    doc_id = nullif(col("doc_id"), lit(MAX_DOC_ID)).alias("doc_id")
    return top_hits.select("query_id", "rank", doc_id, "score")
