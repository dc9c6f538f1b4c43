"""Test pruned, sharded BM25 search against brute-force scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    id_order,
    normalized_words,
    sorted_tuples,
    random_text,
)
from townvoice.llm import bm25_search
from townvoice.llm.block_max_wand import InvertedIndex, QueryBatch
from townvoice.llm.bm25_search import SearchLayout, bm25_top_k
from townvoice.llm.segments import Segment

QUERIES_SCHEMA = "query_id long, text string"


def brute_force_bm25(rows, queries, k):
    term_freqs = [Counter(normalized_words(text)) for _, text in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score(terms, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (tf[term] * 2.2 / (tf[term] + length_norm))
            for term in terms & tf.keys()
        )

    for query_id, text in set(queries):
        terms = set(normalized_words(text))
        scored = [
            (score(terms, tf), doc_id)
            for (doc_id, _), tf in zip(rows, term_freqs, strict=True)
        ]
        ranked = sorted(
            (hit for hit in scored if hit[0]), key=lambda h: (-h[0], id_order(h[1]))
        )
        yield from (
            (query_id, rank, doc_id, s)
            for rank, (s, doc_id) in enumerate(ranked[:k], 1)
        )


def search_matrix(impacts, query_term_mask, ids, k, block_size):
    terms, doc_indices = np.nonzero(impacts)
    batch = QueryBatch(len(query_term_mask), *np.nonzero(query_term_mask), k)
    batch.search(
        InvertedIndex.build(
            ids, terms, doc_indices, impacts[terms, doc_indices], block_size
        )
    )
    return batch


@pytest.mark.parametrize("seed", range(12))
def test_pruning_preserves_hits_and_ties(seed):
    rng = np.random.default_rng(seed)
    density = 1 / np.arange(1, 201)[:, None]
    impacts = rng.integers(1, 4, (200, 900)) * (rng.random((200, 900)) < density) / 4
    query_term_mask = rng.random((60, 200)) < rng.choice([0.003, 0.02, 0.3], (60, 1))
    ids = rng.permutation(900)
    batch = search_matrix(
        impacts, query_term_mask, ids, 5, block_size=[1, 16, 300][seed % 3]
    )
    expected = [
        (query, ids[i], scores[i])
        for query, scores in enumerate(query_term_mask @ impacts)
        for i in np.lexsort([ids, -scores])[:5]
        if scores[i]
    ]
    assert list(zip(*batch.hits(), strict=True)) == expected


def test_skips_blocks_with_only_a_common_term():
    impacts = np.zeros((2, 10_000))
    impacts[0], impacts[1, [3, 5, 7000]] = 0.1, [5, 5, 6]
    batch = search_matrix(
        impacts, np.ones((1, 2), bool), np.arange(10_000), 2, block_size=50
    )
    assert batch.ids.tolist() == [[7000, 3]]
    assert batch.fully_scored == 100


@pytest.mark.parametrize(
    "layout",
    [
        SearchLayout(),
        SearchLayout(["key"], shard_bytes=150_000, group_bytes=2000, block_documents=4),
    ],
)
def test_sharded_search_matches_brute_force(spark, no_shortcuts, layout):
    rng = random.Random(0)
    rows = [
        (n, random_text(n, rng.randint(1, 60), rng.choice([20, 400])))
        for n in range(200)
    ]
    rows += [(500 - n, "Tied, Über-text") for n in range(100)]
    rows += [
        (None, "orphan tied"),
        (600, None),
        (601, ""),
        (602, "twice"),
        (602, "twice"),
    ]
    rows += [(603, f"{random_text(1, 100_000)} needle")]
    queries = [
        *rows[:200:10],
        (1000, "TIED Über"),
        (1000, "TIED Über"),
        (1001, None),
        (1002, "?"),
    ]
    queries += [(None, "orphan"), (1003, "twice"), (1003, "needle"), (1004, "unheard")]
    actual = bm25_top_k(
        documents(spark, rows),
        documents(spark, queries, QUERIES_SCHEMA),
        7,
        layout=layout,
    )
    actual, expected = sorted_tuples(actual.collect()), sorted_tuples(
        brute_force_bm25(rows, queries, 7)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_documents_are_tokenized_once_across_query_groups(spark, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_segments = bm25_search._segments

    def segments_spy(max_texts, batches):
        for batch in original_segments(max_texts, batches):
            tokenized_count.add(len(Segment.unpack(batch["text"][0].as_py()).ids))
            yield batch

    monkeypatch.setattr(bm25_search, "_segments", segments_spy)
    rows = [(n, random_text(n, 40)) for n in range(60)]
    docs = documents(spark, rows)
    queries = documents(spark, rows, QUERIES_SCHEMA)
    hits = bm25_top_k(docs, queries, 1, layout=SearchLayout(group_bytes=500)).collect()
    assert sorted((hit.query_id, hit.doc_id) for hit in hits) == [
        (n, n) for n in range(60)
    ]
    assert tokenized_count.value == 60


def test_segment_serialization_preserves_postings():
    texts = pa.array(["b a B", "", "a " * 70_000])
    segment = Segment.unpack(Segment.of(np.array([7, 8, 2**62]), texts).pack())
    assert (segment.ids.tolist(), segment.lengths.tolist()) == (
        [7, 8, 2**62],
        [3, 0, 70_000],
    )
    expected_stats = {"term": [b"b", b"a"], "texts": [1, 2], "words": [2, 70_001]}
    assert segment.statistics().to_pydict() == expected_stats
    postings = segment.postings_of(
        pa.array([b"a", b"unheard", b"b"], pa.large_binary())
    )
    assert list(zip(*postings, strict=True)) == [(0, 0, 1), (0, 2, 70_000), (2, 0, 2)]


def test_empty_inputs(spark):
    non_empty, empty = [(1, "a word")], []
    for rows, queries in (
        (non_empty, empty),
        (empty, non_empty),
        ([(1, None)], non_empty),
    ):
        assert not bm25_top_k(
            documents(spark, rows), documents(spark, queries, QUERIES_SCHEMA)
        ).collect()


def test_rescores_only_candidates_without_losing_hits_to_rounding(monkeypatch):
    candidate_counts = []
    original_admit = QueryBatch._admit

    def admit_spy(batch, queries, ids, scores):
        candidate_counts.append(scores.size)
        original_admit(batch, queries, ids, scores)

    monkeypatch.setattr(QueryBatch, "_admit", admit_spy)
    impacts = np.ones((40, 2000))
    # The differences between these scores are too small to resolve in float32.
    impacts[:, -30:] = 4 + np.random.default_rng(0).integers(0, 200, (40, 30)) / 2**28
    batch = search_matrix(
        impacts, np.ones((1, 40), bool), np.arange(2000), 3, block_size=2000
    )
    totals = impacts.sum(axis=0)
    top_ids = np.argsort(-totals, kind="stable")[:3]
    assert (batch.ids.tolist(), batch.scores.tolist()) == (
        [list(top_ids)],
        [list(totals[top_ids])],
    )
    assert sum(candidate_counts) == 30
