"""Tests for text expressions, document text rendering and chunking."""

import hashlib
import random
import re
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_sorted
from townvoice.functions.text import render_template, strip, words
from townvoice.models.encoders import word_encoder
from townvoice.operators.chunking import chunk_documents
from townvoice.operators.documents import (
    business_documents,
    label_sentiment,
    review_documents,
)
from townvoice.operators.embedding import vector_metadata

TEXTS = st.lists(
    st.text(st.characters(codec="utf-8") | st.sampled_from("aZ9 İK")), min_size=1
)


def reference_tokenize(text: str) -> list[str]:
    return [word.lower() for word in re.findall("[A-Za-z0-9]+", text)]


def test_business_document_text_uses_defaults_for_null_fields(spark):
    document = business_documents(
        make_df(spark, "businesses", [{"business_id": "b"}])
    ).first()
    assert document.document_text.split("\n") == [
        "Business Name: Unknown",
        "Primary Category: N/A",
        "Categories: N/A",
        "Location: , ,  ",
        "Coordinates: Lat N/A, Lon N/A",
        "Rating: N/A stars (0 reviews)",
        "Price Range: N/A",
        "Operating Status: Closed",
        "Hours: ",
        "Features: ",
    ]
    assert (document.primary_category, document.category_list) == (None, None)


def test_trailing_separator_remains_when_last_field_is_null(spark):
    listings = [
        {
            "hours_saturday": "9:0-12:0",
            "attributes_outdoorseating": "True",
            "categories": " a, b,",
        },
        {
            "hours_monday": "",
            "hours_sunday": "None",
            "attributes_wifi": "u'no'",
            "categories": "",
        },
    ]
    documents = business_documents(make_df(spark, "businesses", listings))
    assert collect_sorted(
        documents, "hours", "business_features", "primary_category", "category_list"
    ) == [
        ("Monday:  | Sunday: None", "wifi=u'no'", "", [""]),
        ("Saturday: 9:0-12:0 | ", "outdoorseating=True, ", "a", [" a", " b", ""]),
    ]


def test_review_document_text(spark):
    listing = {
        "business_id": "b",
        "name": "Inn",
        "city": "Alder",
        "state": "AA",
        "categories": "X",
    }
    reviews = [
        ("r1", "b", "u", date(2018, 5, 30), 2.0, " Cold 😀"),
        {"review_id": "r2"},
    ]
    businesses = make_df(spark, "businesses", [listing])
    documents = review_documents(make_df(spark, "reviews", reviews), businesses)
    assert collect_sorted(
        documents, "document_id", "review_length", "document_text"
    ) == [
        (
            "doc_rev_r1",
            7,
            "Review for Inn (Alder, AA)\nCategory: X\nReview Rating: 2.0 stars\n"
            "Date: 2018-05-30\nSentiment: negative\nContent:  Cold 😀",
        ),
        (
            "doc_rev_r2",
            0,
            "Review for Unknown Business (, )\nCategory: N/A\nReview Rating: N/A stars\n"
            "Date: N/A\nSentiment: negative\nContent: ",
        ),
    ]


def test_sentiment_is_neutral_only_for_exactly_three_stars(spark):
    labelled = label_sentiment(
        make_df(spark, "stars double", [(None,), (3.0,), (3.5,), (4.0,)])
    )
    labels = [label for _, label in collect_sorted(labelled)]
    assert labels == ["negative", "neutral", "negative", "positive"]


def test_load_time_is_stored_in_utc_during_session_timezone_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    as_of = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    documents = business_documents(
        make_df(spark, "businesses", [{"business_id": "b"}]), as_of
    )
    assert vector_metadata(documents).first().last_updated == "2024-03-10 02:30:00"


def test_numbers_render_in_shortest_positional_notation(spark):
    randint = random.Random(1).randint
    numbers = [float(f"{randint(-99999, 99999)}e{randint(-25, 9)}") for _ in range(999)]
    numbers += [0.0, 4.0, 0.1 + 0.2, 1e7, 0.001, -96.99421512345678]
    rendered = make_df(spark, "x double", [(x,) for x in numbers]).select(
        "x", render_template("{x!n}")
    )
    assert dict(collect_sorted(rendered)) == {
        x: np.format_float_positional(x, trim="0") for x in numbers
    }


def test_templates_preserve_quotes_and_backslashes(spark):
    df = make_df(spark, "a string, b string", [("{b}", None)])
    assert (
        df.select(render_template("it's \\n {a}\n{b:'\\'}")).first()[0]
        == "it's \\n {b}\n'\\'"
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    inner = "a" + " " * 200_000 + "b"
    df = make_df(spark, "text string", [(f"\xa0\t\n{inner}\u3000\r\n",)])
    assert df.select(strip("text")).first()[0] == inner


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS)
def test_words_extracts_ascii_alphanumeric_tokens(spark, texts):
    tokenized = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", words("text")
    )
    assert dict(collect_sorted(tokenized)) == {
        text: reference_tokenize(text) for text in texts
    }


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_encoder_uses_signed_feature_hashing(texts):
    expected = np.zeros((len(texts), 384))
    for row, text in enumerate(texts):
        for word in reference_tokenize(text):
            word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
            expected[row, word_hash % 384] += -1 if word_hash // 65536 % 2 else 1
    assert np.array_equal(word_encoder().load()(texts), expected)


def test_chunking_stops_at_first_chunk_reaching_end_of_text(spark):
    lengths = [0, 1, 1000, 1001, 1800, 1801]
    rows = [(n, "😀" * n) for n in lengths] + [(-1, None)]
    chunks = chunk_documents(make_df(spark, "n int, document_text string", rows))
    assert dict(collect_sorted(chunks.groupBy("n").count())) == {
        1: 1,
        1000: 1,
        1001: 2,
        1800: 2,
        1801: 3,
    }


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS, st.integers(0, 4), st.integers(1, 5))
def test_chunks_reassemble_into_original_text(spark, texts, overlap, step):
    documents = make_df(spark, "n int, document_text string", list(enumerate(texts)))
    reassembled = [""] * len(texts)
    chunks = chunk_documents(documents, size=overlap + step, overlap=overlap)
    for n, chunk_idx, chunk in collect_sorted(chunks):
        reassembled[n] += chunk[overlap:] if chunk_idx else chunk
    assert reassembled == texts


@pytest.mark.parametrize("overlap", [-1, 100, 101])
def test_chunking_rejects_out_of_range_overlap(spark, overlap):
    with pytest.raises(ValueError, match="overlap"):
        chunk_documents(
            make_df(spark, "document_text string", []), size=100, overlap=overlap
        )
