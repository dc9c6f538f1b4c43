"""Test reports against hand-computed values on a small synthetic dataset."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.odd_tables import write_tables
from tests.support import make_df, physical_plan, collect_sorted
from townvoice.operators import keywords
from townvoice.operators.insights import complaint_terms
from townvoice.plans import dashboard, insights, search
from townvoice.plans.inputs import PlanInputs

LISTINGS = [
    {
        "business_id": "a",
        "name": "Inn",
        "city": "Alder",
        "state": "OR",
        "review_count": 5,
    },
    {
        "business_id": "b",
        "name": "Dinner 100%",
        "city": "Birch",
        "review_count": 9,
        "is_open": 1,
    },
    {"business_id": "c", "name": "Inn", "categories": " Bars, Inns"},
]

# Review id, business id, user id, day in May, stars, text, embedding. The fixture duplicates r1.
REVIEWS = [
    ("r1", "a", "kind", 1, 5.0, "Good soup", [1.0, 0.0]),
    ("r2", "a", "kind", 3, 4.0, "good GOOD bread, today", [0.75, 0.25]),
    ("r3", "a", None, 2, 3.0, "soup", [0.5, 0.5]),
    ("r4", "a", None, None, None, None, [0.0, 1.0]),
    ("r5", "b", "harsh", 9, 1.0, "cold soup, cold", [0.25, 0.75]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    columns = (
        "review_id",
        "business_id",
        "user_id",
        "date",
        "stars",
        "text",
        "embedding",
    )
    reviews = [dict(zip(columns, review, strict=True)) for review in REVIEWS]
    for review in reviews:
        review["date"] = review["date"] and date(2020, 5, review["date"])
    orphan_vectors = [
        {"review_id": f"x{n:02d}", "embedding": [0.375, 0.0]} for n in range(12)
    ]
    query = {"question": "Good, cold", "embedding": [1, 0]}
    tables = {
        "businesses": LISTINGS,
        "reviews": [reviews[0], *reviews],
        "review_vectors": reviews + orphan_vectors,
        "lookup_terms": [
            {"term_id": n, "term": t} for n, t in enumerate([" INN ", "b_r", "d%0"])
        ],
        "search_requests": [{"query_id": 1, **query, "top_k": 1, "city": "birch"}],
        "standing_questions": [
            {"topic_id": 0, "topic": "food", "embedding": [1, 0]},
            {"topic_id": 1, "topic": "staff", "embedding": [0, 1]},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def test_dashboard_counts_duplicates_and_treats_null_stars_as_negative(spark, folder):
    columns = (
        "location is_open total_reviews avg_stars pos_pct neg_pct filled_stars".split()
    )
    assert collect_sorted(
        dashboard.business_dashboard(spark, folder), "business_id", *columns
    ) == [
        ("a", "Alder, OR", False, 5, 4.25, 60, 20, 4),
        ("b", None, True, 1, 1, 0, 100, 1),
        ("c", None, False, 0, 0, 0, 0, 0),
    ]


def test_business_search_ranks_matches_by_review_count(spark, folder):
    hits = collect_sorted(
        dashboard.business_search(spark, folder), "term_id", "rank", "business_id"
    )
    assert hits == [
        (0, 1, "b"),
        (0, 2, "a"),
        (0, 3, "c"),
        (1, 1, "b"),
        (1, 2, "c"),
        (2, 1, "b"),
    ]


def test_feedback_is_sorted_newest_first_and_praise_precedes_complaints(spark, folder):
    log = collect_sorted(
        dashboard.feedback_log(spark, folder), "business_id", "rank", "review_id"
    )
    assert [review_id for *_, review_id in log] == ["r2", "r3", "r1", "r1", "r4", "r5"]
    page = dashboard.recent_praise_and_complaints(spark, folder).filter(
        "business_id = 'a'"
    )
    expected = [(1, 1, "r2"), (2, 2, "r1"), (3, 3, "r1"), (4, 1, "r4")]
    assert collect_sorted(page, "position", "rank", "review_id") == expected


def test_keyword_scores_match_bm25_for_five_reviews_averaging_two_words(spark, folder):
    idf_good = math.log(1 + 3.5 / 2.5)
    idf_cold = math.log(1 + 4.5 / 1.5)
    assert collect_sorted(
        search.keyword_search(spark, folder), "rank", "review_id", "score"
    ) == [
        (1, "r5", round(idf_cold * 4.4 / (2 + 1.2 * 1.375), 6)),
        (2, "r2", round(idf_good * 4.4 / (2 + 1.2 * 1.75), 6)),
        (3, "r1", round(idf_good, 6)),
    ]


def test_keyword_search_avoids_grouping_by_text_and_supports_batching(
    spark, folder, monkeypatch
):
    def capture_plan(df):
        plans.append(physical_plan(df))
        return df

    plans = []
    monkeypatch.setattr(keywords, "materialize", capture_plan)
    queries = [(1, "good cold"), (2, "soup"), (3, "bread soup today"), (4, None)]
    tables = (
        make_df(spark, "query_id long, question string", queries),
        PlanInputs(spark, folder)["reviews"],
    )
    unbatched = collect_sorted(keywords.keyword_search(*tables))
    (exchange,) = (line for line in plans[0].splitlines() if "hashpartitioning" in line)
    assert "text" not in exchange
    assert (
        collect_sorted(keywords.keyword_search(*tables, max_words=2)) == unbatched
        and len(plans) > 3
    )


def test_rank_fusion_preserves_rank_gaps_from_orphan_vectors(spark, folder):
    assert [row[1:] for row in collect_sorted(search.hybrid_search(spark, folder))] == [
        (1, "r1", 1, 3, round(1 / 61 + 1 / 63, 9)),
        (2, "r2", 2, 2, round(2 / 62, 9)),
        (3, "r5", 16, 1, round(1 / 76 + 1 / 61, 9)),
        (4, "r3", 3, None, round(1 / 63, 9)),
        (5, "r4", 17, None, round(1 / 77, 9)),
    ]


def test_widening_search_finds_sixteenth_vector_on_second_fetch(spark, folder):
    assert collect_sorted(search.widening_search(spark, folder)) == [(1, 2, 17, ["r5"])]


def test_reviews_are_assigned_to_nearest_topic_with_ties_broken_by_topic_id(
    spark, folder
):
    assert collect_sorted(insights.business_pain_points(spark, folder)) == [
        ("a", 0, "food", 3, 2, 0, 0, 2),
        ("a", 1, "staff", 1, 0, 1, 100, 1),
        ("b", 1, "staff", 1, 0, 1, 100, 1),
    ]
    briefing = insights.owner_briefings(spark, folder).filter(
        "business_id = 'a' AND topic_id = 1"
    )
    expected = [(1, "r4", 1), (2, "r3", 0.5), (3, "r2", 0.25), (4, "r1", 0)]
    assert collect_sorted(briefing, "rank", "review_id", "score") == expected


def test_representative_reviews_are_closest_to_group_centroid(spark, folder):
    positive = insights.representative_reviews(spark, folder).filter(
        "sentiment = 'positive'"
    )
    expected = [(1, "r1", 2, 0.875), (2, "r2", 2, 0.6875)]
    assert (
        collect_sorted(positive, "rank", "review_id", "group_size", "closeness")
        == expected
    )


def test_complaint_term_lift_compares_negative_and_positive_reviews(spark, folder):
    inputs = PlanInputs(spark, folder)
    inns = inputs["businesses"].selectExpr("business_id", "'Inns' AS categories")
    assert collect_sorted(
        complaint_terms(inputs["reviews"], inns, min_complaints=1)
    ) == [
        ("Inns", 1, "cold", 1, 0, 2),
        ("Inns", 2, "soup", 1, 1, 1),
    ]


def test_fair_ratings_split_deviation_from_mean_between_business_and_sole_reviewer(
    spark, folder
):
    global_mean = 10 / 3
    assert collect_sorted(insights.fair_ratings(spark, folder)) == [
        ("a", 2, 4.5, approx(global_mean + (4.5 - global_mean) * 2 / 9)),
        ("b", 1, 1, approx(global_mean + (1 - global_mean) / 7)),
    ]
