"""BM25 keyword search over reviews, and hybrid search that fuses it with a vector ranking."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    col,
    desc,
    explode,
    length,
    lit,
    sort_array,
    xxhash64,
    zeroifnull,
)

from townvoice.functions.matrices import concat_bytes, postings, round_half_up
from townvoice.functions.shortlists import EXCLUDED, ScoreBlock
from townvoice.functions.text import words
from townvoice.operators.distribution import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    spread,
)
from townvoice.operators.ranking import top_n
from townvoice.operators.similarity import knn_join, whole_batch
from townvoice.operators.sums import sum_arrays
from townvoice.sources.workspace import materialize

# Standard BM25 parameters k1 and b (Robertson and Zaragoza, 2009).
TERM_SATURATION = 1.2
LENGTH_WEIGHT = 0.75
SCORE_DECIMALS = 6

# Standard reciprocal rank fusion constant (Cormack, Clarke and Büttcher, 2009).
FUSION_OFFSET = 60
FUSION_DECIMALS = 9

_TERM_COUNTS_SCHEMA = "review_id string, length long, found binary"
_PAIR_BYTES = 8


def _count_terms(vocabulary: pa.Array, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each review's ``length`` and its packed (query term id, count) pairs as ``found``."""
    rows, codes, counts, batch_terms = postings(batch["text"].fill_null("").to_pylist())
    lengths = np.bincount(rows, counts, len(batch)).astype(np.int64)
    term_ids = pc.index_in(batch_terms, vocabulary).fill_null(-1).to_numpy()[codes]
    matches = np.flatnonzero(term_ids >= 0)
    matches = matches[np.argsort(rows[matches] << 32 | term_ids[matches])]
    pairs = np.column_stack([term_ids[matches], counts[matches]]).astype(np.int32)
    offsets = _PAIR_BYTES * np.searchsorted(rows[matches], np.arange(len(batch) + 1))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(pairs.tobytes()),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    return pa.record_batch(
        {"review_id": batch["review_id"], "length": lengths, "found": packed}
    )


def _unpack_term_counts(
    term_counts: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the ``found`` column into arrays of row indices, term ids and counts."""
    sizes = pc.binary_length(term_counts["found"]).to_numpy() // _PAIR_BYTES
    pairs = np.frombuffer(concat_bytes(term_counts["found"]), np.int32).reshape(-1, 2)
    return np.repeat(np.arange(len(term_counts)), sizes), *pairs.T


def _bm25(
    idf: np.ndarray,
    mean_length: float,
    vocabulary: pa.Array,
    questions: pa.Table,
    term_counts: pa.RecordBatch,
) -> Iterator[ScoreBlock]:
    """Score a batch of reviews term at a time, so the cost scales with the matching terms."""
    doc_indices, term_ids, counts = _unpack_term_counts(term_counts)
    by_term = np.argsort(term_ids, kind="stable")
    doc_indices = doc_indices[by_term]
    term_ids = term_ids[by_term]
    counts = counts[by_term]
    relative_lengths = term_counts["length"].to_numpy()[doc_indices] / mean_length
    length_norm = TERM_SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
    )
    weights = idf[term_ids] * ((TERM_SATURATION + 1) * counts / (counts + length_norm))

    for query_indices, rows in whole_batch(questions, term_counts):
        query_terms = questions["words"].take(query_indices).combine_chunks()
        query_term_ids = pc.index_in(query_terms.flatten(), vocabulary).to_numpy()
        scores = np.zeros((len(query_indices), len(rows)))
        for query_index, start, end in zip(
            pc.list_parent_indices(query_terms).to_numpy(),
            np.searchsorted(term_ids, query_term_ids, "left"),
            np.searchsorted(term_ids, query_term_ids, "right"),
            strict=True,
        ):
            scores[query_index, doc_indices[start:end]] += weights[start:end]
        rounded = np.where(scores > 0, round_half_up(scores, SCORE_DECIMALS), EXCLUDED)
        yield ScoreBlock(query_indices, rows, rounded)


def _bm25_search(
    questions: DataFrame, vocabulary: pa.Array, reviews: DataFrame, n: int
) -> DataFrame:
    sc = reviews.sparkSession.sparkContext
    vocab_size = len(vocabulary)
    vocab_bc = sc.broadcast(vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_count_terms(vocab_bc.value, batch) for batch in batches)

    def compute_stats(batch: pa.RecordBatch) -> np.ndarray:
        doc_freqs = np.bincount(_unpack_term_counts(batch)[1], minlength=vocab_size)
        return np.append(doc_freqs, [len(batch), pc.sum(batch["length"]).as_py()])

    texts = spread(reviews.select("review_id", "text"))
    term_counts = materialize(
        texts.mapInArrow(count_partition_terms, _TERM_COUNTS_SCHEMA).distinct()
    )
    doc_freqs, (num_docs, total_length) = np.split(
        sum_arrays(term_counts, compute_stats, (vocab_size + 2,)), [vocab_size]
    )
    idf_bc = sc.broadcast(np.log(1 + (num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)))

    def score_batch(queries: pa.Table, batch: pa.RecordBatch) -> Iterator[ScoreBlock]:
        return _bm25(
            idf_bc.value, total_length / num_docs, vocab_bc.value, queries, batch
        )

    return knn_join(
        questions, term_counts.filter(length("found") > 0), n, scorer=score_batch
    )


def keyword_search(
    requests: DataFrame,
    reviews: DataFrame,
    n: int = 50,
    max_words: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each query's top `n` reviews by BM25, among those matching at least one term.

    Each text is tokenized once, map-side, into its length and query term counts. Deduplication,
    IDF weighting and scoring run on those narrow rows. The query vocabulary is broadcast; if it
    exceeds `max_words`, the requests are split in two and each half is searched separately.
    """

    def search(questions: DataFrame, split_depth: int = 0) -> DataFrame:
        terms = questions.select(explode("words").alias("word")).distinct()
        vocabulary = terms.limit(max_words + 1).toArrow()
        if len(vocabulary) > max_words:
            if questions.count() > 1:
                hash_bit = bit_get(xxhash64("query_id"), lit(split_depth))
                left, right = (
                    search(questions.filter(hash_bit == bit), split_depth + 1)
                    for bit in (0, 1)
                )
                return left.union(right)
            vocabulary = terms.toArrow()
        return _bm25_search(questions, vocabulary["word"].combine_chunks(), reviews, n)

    query_terms = sort_array(array_distinct(words("question")))
    return search(requests.select("query_id", query_terms.alias("words")))


def fuse_rankings(vector_hits: DataFrame, keyword_hits: DataFrame) -> DataFrame:
    """Full outer join two rankings, keeping both ranks and a reciprocal rank fusion ``score``."""
    join_keys = ["query_id", "review_id"]
    ranks = vector_hits.select(*join_keys, col("rank").alias("vector_rank")).join(
        keyword_hits.select(*join_keys, col("rank").alias("keyword_rank")),
        join_keys,
        "full",
    )
    rrf_scores = [
        zeroifnull(1 / (FUSION_OFFSET + col(name))) for name in ranks.columns[2:]
    ]
    return ranks.withColumn(
        "score", F.round(rrf_scores[0] + rrf_scores[1], FUSION_DECIMALS)
    )


def hybrid_search(
    requests: DataFrame,
    reviews: DataFrame,
    review_vectors: DataFrame,
    n: int = 10,
    candidates: int = 50,
) -> DataFrame:
    """Fuse the top vector and keyword `candidates` and return the top `n` present in `reviews`."""
    queries = requests.select("query_id", "embedding")
    vector_hits = knn_join(
        queries, review_vectors.select("review_id", "embedding"), candidates
    )
    vector_hits = broadcast_if_small(vector_hits, candidates * requests.count())
    valid_hits = reviews.select("review_id").join(vector_hits, "review_id").distinct()
    fused = fuse_rankings(valid_hits, keyword_search(requests, reviews, candidates))
    return top_n(fused, ["query_id"], [desc("score"), "review_id"], n).select(
        "query_id", "rank", "review_id", "vector_rank", "keyword_rank", "score"
    )
