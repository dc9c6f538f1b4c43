"""Tests for each standard search rule, using vectors whose first component is their score."""

import pytest

from tests.support import make_df, collect_sorted
from townvoice.operators.context import build_context, build_prompts, evidence_table
from townvoice.operators.corpora import Corpora, Corpus
from townvoice.operators.documents import business_documents, review_documents
from townvoice.operators.filtered_search import prefiltered_search
from townvoice.operators.filters import (
    filter_business,
    filter_city,
    filter_min_stars,
    filter_sentiment,
    prepare_requests,
    route_doc_type,
)
from townvoice.operators.search import OverfetchFactors, semantic_search
from townvoice.plans.inputs import PlanInputs

VECTORS_SCHEMA = "document_id string, embedding array<float>"

# (review_id, business_id, stars, score). Business "a" has the top ten reviews; "b" has the rest.
REVIEWS = [(f"a{n}", "a", 2.5, 0.875) for n in range(10)] + [
    ("b1", "b", 4.5, 0.5),
    ("b2", "b", 3.5, 0.25),
    ("b0", "b", 5.0, 0.125),
    ("b3", "b", None, 0.0),
]


@pytest.fixture(scope="module")
def corpora(spark) -> Corpora:
    business_rows = [
        {"business_id": "a", "city": "Alder", "stars": 4.0},
        {"business_id": "b", "city": "Birch"},
    ]
    review_rows = [
        (key, business_id, None, None, stars, " ok ")
        for key, business_id, stars, _ in REVIEWS
    ]
    businesses = make_df(spark, "businesses", business_rows)
    reviews = make_df(spark, "reviews", review_rows)
    business_vectors = make_df(spark, VECTORS_SCHEMA, [("doc_biz_a", [0.5])])
    review_vectors = make_df(
        spark,
        VECTORS_SCHEMA,
        [(f"doc_rev_{key}", [score]) for key, *_, score in REVIEWS],
    )
    return Corpora(
        Corpus("business", business_documents(businesses), business_vectors),
        Corpus("review", review_documents(reviews, businesses), review_vectors),
    )


def make_requests(spark, *options: dict):
    defaults = {"question": "{?}", "embedding": [1.0]}
    rows = [
        {"query_id": n, **defaults, **overrides} for n, overrides in enumerate(options)
    ]
    return make_df(spark, "search_requests", rows)


CASES = {
    "filters apply after the cut": ({"top_k": 1, "city": "birch"}, []),
    "a wider cut lets the match through": ({"top_k": 2, "city": "birch"}, ["b1", "b2"]),
    "backfill outranks a weak hit but never evicts it": (
        {"doc_type": "review", "top_k": 3, "business_id": "b"},
        ["b1", "b0*", "b2"],
    ),
    "backfill ignores the city but not the rating": (
        {"top_k": 3, "business_id": "b", "city": "nowhere", "min_stars": 4.0},
        ["b0*", "b1*"],
    ),
    "profiles ignore review filters, fill places and win ties": (
        {"top_k": 3, "business_id": "b", "sentiment": "POSITIVE"},
        ["a", "b1", "b0*"],
    ),
    "no backfill without searching reviews": (
        {"doc_type": "business", "business_id": "b"},
        ["a"],
    ),
    "an unknown corpus has nothing": ({"doc_type": "tips", "business_id": "b"}, []),
    "nothing is wanted": ({"top_k": 0}, []),
}


@pytest.fixture(scope="module")
def hits(spark, corpora):
    requests = make_requests(spark, *(options for options, _ in CASES.values()))
    results = semantic_search(
        requests, corpora, overfetch=OverfetchFactors(reviews_of_one_business=4)
    )
    return spark.createDataFrame(results.toArrow())


@pytest.mark.parametrize("case", CASES)
def test_search_rule(hits, case):
    rows = (
        hits.filter(hits.query_id == list(CASES).index(case)).orderBy("rank").collect()
    )
    assert [row.document_id[8:] + "*" * row.backfilled for row in rows] == CASES[case][
        1
    ]


def test_reviews_are_filtered_before_business_join(spark, odd_dir, no_shortcuts):
    reviews = PlanInputs(spark, odd_dir).indexed_corpus("review")
    matched_df = reviews.documents(
        among=make_df(spark, "document_id string", [("doc_rev_r1",)])
    )
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Join LeftSemi")
    assert collect_sorted(matched_df, "review_id") == [("r1",)]


def test_prefiltered_search_does_not_miss_matches(spark, corpora):
    results = prefiltered_search(
        make_requests(spark, {"top_k": 1, "city": "birch"}), corpora
    )
    assert collect_sorted(results, "document_id") == [("doc_rev_b1",)]


@pytest.mark.parametrize("search", [semantic_search, prefiltered_search])
def test_search_without_corpora_returns_empty_result_with_same_schema(
    spark, corpora, search
):
    requests = make_requests(spark, {})
    empty_df = search(requests, Corpora())
    assert empty_df.isEmpty()
    assert empty_df.dtypes == search(requests, Corpora(corpora.businesses)).dtypes


@pytest.mark.parametrize(
    ("keep", "value", "count"),
    [
        (filter_city, "BIRCH", 4),
        (filter_city, " birch", 0),
        (filter_city, "", 14),
        (filter_min_stars, 3.5, 3),
        (filter_min_stars, -1, 13),
        (filter_min_stars, 0, 14),
        (filter_sentiment, "Negative", 12),
        (filter_business, "B", 0),
        (filter_business, None, 14),
    ],
)
def test_single_filters(corpora, keep, value, count):
    assert keep(corpora.reviews.documents(), value).count() == count


def test_requests_are_routed_by_doc_type(spark):
    requests = make_requests(spark, {}, {"doc_type": "review"}, {"doc_type": "Review"})
    routes = collect_sorted(
        route_doc_type(prepare_requests(requests)), "query_id", "document_type"
    )
    assert routes == [(0, "business"), (0, "review"), (1, "review")]


def test_context_numbers_documents_per_type_and_includes_corpus_name(spark, hits):
    questions = make_requests(spark, *[{}] * len(CASES)).select("query_id", "question")
    prompts = build_prompts(
        build_context(questions, hits, "guide"), corpus_name="guide"
    )
    messages = dict(collect_sorted(prompts, "query_id", "user_message"))
    prefix = "USER QUESTION:\n{?}\n\nRETRIEVED GUIDE INFORMATION:\n"
    assert (
        messages[0]
        == prefix + "No relevant guide information was found for this query."
    )
    blocks = messages[4].removeprefix(prefix).split("\n\n" + "─" * 60 + "\n\n")
    headings = [block.split("\n")[0] for block in blocks]
    assert headings == ["BUSINESS PROFILE 1", "REVIEW 1", "REVIEW 2"]
    assert blocks[1].startswith(
        "REVIEW 1\nBusiness: Unknown Business\nCity: Birch\nRating: 4.5/5\nSentiment: Positive\n"
        "Date: N/A\n\nReview:\nReview for"
    )
    assert blocks[1].endswith("Content:  ok")


def test_star_bar_rounds_half_to_even(spark, hits):
    ratings = make_df(
        spark, "rating double", [(None,), (-2.0,), (2.5,), (3.5,), (4.5,), (9.0,)]
    )
    evidence_df = evidence_table(
        ratings.unionByName(hits.limit(0), allowMissingColumns=True)
    )
    bars = [bar for _, bar in collect_sorted(evidence_df, "rating", "star_bar")]
    assert bars == ["☆☆☆☆☆", "☆☆☆☆☆", "★★☆☆☆", "★★★★☆", "★★★★☆", "★★★★★"]
