"""Tests for answer generation and caching. All questions, API keys and responses are fake."""

import io
import json
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError

import pytest

from tests.odd_tables import BUSINESS_IDS
from tests.support import CallLog, make_df, recording_encoder, collect_sorted
from townvoice import settings
from townvoice.jobs.answers import Answerer
from townvoice.jobs.end_to_end import run_pipeline
from townvoice.models.generators import (
    Generator,
    Prompt,
    extractive_generator,
    hosted_generator,
)
from townvoice.operators.context import BLOCK_SEPARATOR
from townvoice.plans import answers, insights
from townvoice.plans.inputs import PlanInputs


@pytest.fixture
def journal(tmp_path) -> CallLog:
    return CallLog(tmp_path / "journal")


def echo_generator(
    call_log: CallLog, error_type: type[Exception] | None = None
) -> Generator:
    """Return a stub that logs and echoes each question, raising `error_type` (if set) on "bad"."""

    def complete(prompt: Prompt) -> str:
        question = prompt.user_message.split("\n")[1]
        call_log.add([question])
        if error_type and question == "bad":
            raise error_type("no luck")
        return f" {question} at {prompt.temperature} in {prompt.max_tokens}\n"

    return Generator(
        "echo", lambda: complete, 2, concurrency=2, attempts=2, first_pause=0.0
    )


def make_contexts(spark, *questions: str):
    rows = [(n, question, "context") for n, question in enumerate(questions)]
    return make_df(spark, "query_id long, question string, context string", rows)


def test_only_failed_and_changed_prompts_are_resent(spark, journal, tmp_path):
    path = f"{tmp_path}/answers"
    flaky_answerer = Answerer(spark, path, echo_generator(journal, TimeoutError))
    assert collect_sorted(
        flaky_answerer.answer(make_contexts(spark, "a", "bad", "c")), "answer", "error"
    ) == [
        (None, "TimeoutError: no luck"),
        ("a at 0.3 in 800", None),
        ("c at 0.3 in 800", None),
    ]
    assert journal.take() == ["a", "bad", "bad", "c"]

    healthy_answerer = Answerer(spark, path, echo_generator(journal))
    assert (
        collect_sorted(
            healthy_answerer.answer(make_contexts(spark, "a", "bad", "d")), "error"
        )
        == [(None,)] * 3
    )
    assert journal.take() == ["bad", "d"]
    assert collect_sorted(
        healthy_answerer.answer(make_contexts(spark, "a")), "answer"
    ) == [("a at 0.3 in 800",)]
    assert journal.take() == []


def test_cached_answer_cites_sources_from_current_run(spark, journal, tmp_path):
    answerer = Answerer(spark, f"{tmp_path}/answers", echo_generator(journal))
    for source in ("doc_rev_r1", "doc_rev_r9"):
        contexts_df = make_contexts(spark, "a").selectExpr(
            "*", f"array('{source}') AS source_ids"
        )
        for answers_df in (
            answerer.answer(contexts_df),
            spark.read.parquet(answerer.path),
        ):
            assert collect_sorted(answers_df, "source_ids", "answer") == [
                ([source], "a at 0.3 in 800")
            ]
    assert journal.take() == ["a"]


def test_aborted_run_preserves_saved_answers(spark, journal, tmp_path):
    path = f"{tmp_path}/answers"
    contexts_df = make_contexts(spark, *"abc", "bad", *"defgh")
    failing_answerer = Answerer(
        spark, path, replace(echo_generator(journal, PermissionError), save_every=3)
    )
    with pytest.raises(Exception, match="no luck"):
        failing_answerer.answer(contexts_df)
    journal.take()
    assert (
        Answerer(spark, path, echo_generator(journal)).answer(contexts_df).count() == 9
    )
    assert 0 < len(journal.take()) < 9


def test_fixed_reply_skips_generator_call(spark, journal, tmp_path):
    contexts_df = make_contexts(spark, "a", "b").selectExpr(
        "*", "if(question = 'a', 'no', null) reply"
    )
    answerer = Answerer(spark, f"{tmp_path}/answers", echo_generator(journal))
    assert collect_sorted(answerer.answer(contexts_df, "reply"), "answer") == [
        ("b at 0.3 in 800",),
        ("no",),
    ]
    assert journal.take() == ["b"]


def test_extractive_generator_quotes_most_relevant_sentence_per_source():
    review = "REVIEW 1\nBusiness: Inn\nRating: 2.0/5\n\nReview:\nInn\nContent: OK. Parking: $2.50!"
    profile = "BUSINESS PROFILE 1\nName: Bar\nRating: N/A/5\n\nDescription:\nBar\nparking=True"
    prefix = "USER QUESTION:\nAny parking?\n\nRETRIEVED DIRECTORY INFORMATION:\n"
    complete = extractive_generator().load()
    assert complete(
        Prompt("", prefix + review + BLOCK_SEPARATOR + profile, 0.3, 800)
    ) == (
        "- REVIEW 1 (Inn, 2.0/5): Parking: $2.50!\n- BUSINESS PROFILE 1 (Bar, N/A/5): parking=True"
    )
    assert complete(Prompt("", prefix + "Nothing was found.", 0.3, 2)) == "Nothing was"


def test_extractive_generator_splits_token_budget_across_all_sources():
    texts = ["Fine.", "Far too " + "very " * 500 + "long."] * 30
    blocks = [
        f"REVIEW {n}\nBusiness: Inn\n\nReview:\nContent: {t}"
        for n, t in enumerate(texts)
    ]
    context = BLOCK_SEPARATOR.join(blocks)
    message = f"USER QUESTION:\n?\n\nRETRIEVED DIRECTORY INFORMATION:\n{context}"
    answer = extractive_generator().load()(Prompt("", message, 0.3, 800))
    assert [line.split()[2] for line in answer.split("\n")] == [
        str(n) for n in range(60)
    ]
    assert len(answer.split()) == 800 and answer.count("Fine.") == 30


def test_hosted_generator_sends_both_messages_and_api_key(monkeypatch):
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(
            (request.get_header("Authorization"), json.loads(request.data))
        )
        return io.BytesIO(b'{"choices": [{"message": {"content": "hello"}}]}')

    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")
    generator = hosted_generator(
        "https://example.invalid/chat", "small", "MADE_UP_KEY", send=fake_send
    )
    assert generator.load()(Prompt("rules", "question", 0.3, 800)) == "hello"
    messages = [
        {"role": "system", "content": "rules"},
        {"role": "user", "content": "question"},
    ]
    body = {
        "model": "small",
        "messages": messages,
        "temperature": 0.3,
        "max_tokens": 800,
    }
    assert sent_requests == [("Bearer not-a-real-key", body)]


@pytest.mark.parametrize(
    ("key", "status", "raised"),
    [
        ("", 200, PermissionError),
        ("wrong", 401, PermissionError),
        ("right", 429, HTTPError),
    ],
)
def test_only_auth_errors_are_non_retryable(monkeypatch, key, status, raised):
    def fake_send(request, timeout):
        raise HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setenv("MADE_UP_KEY", key)
    generator = hosted_generator(
        "https://example.invalid/chat", "small", "MADE_UP_KEY", send=fake_send
    )
    with pytest.raises(raised):
        generator.load()(Prompt("rules", "question", 0.3, 800))


def test_generator_is_selected_from_settings(spark, configure):
    assert settings.get_generator(spark).name == "extractive"
    configure(
        {
            settings.GENERATOR_URL: "https://example.invalid/chat",
            settings.GENERATOR_MODEL: "small",
            settings.GENERATOR_KEY_VARIABLE: "MADE_UP_KEY",
        }
    )
    assert settings.get_generator(spark).name == "small"


def test_restarted_pipeline_skips_completed_phases(spark, odd_dir, journal, tmp_path):
    def run(encoder):
        questions_df = make_df(
            spark, "query_id long, question string", [(1, "slow staff")]
        )
        paths = (
            f"{odd_dir}/businesses.parquet",
            f"{odd_dir}/reviews.parquet",
            f"{tmp_path}/work",
        )
        return run_pipeline(questions_df, *paths, encoder, extractive_generator())

    with pytest.raises(Exception, match="broke down"):
        run(recording_encoder(journal, fail_on="Review for"))
    assert len(journal.take()) == len(BUSINESS_IDS)
    first_result = collect_sorted(
        run(recording_encoder(journal)), "source_ids", "answer"
    )
    assert len(first_result[0][0]) == 5
    assert not any(text.startswith("Business Name") for text in journal.take())

    files_before = set(Path(tmp_path, "work").rglob("*"))
    assert (
        collect_sorted(run(recording_encoder(journal)), "source_ids", "answer")
        == first_result
    )
    assert journal.take() == ["slow staff"]
    assert set(Path(tmp_path, "work").rglob("*")) == files_before


def test_every_prompt_gets_one_completion(spark, odd_dir):
    completions = answers.generated_answers(spark, odd_dir).collect()
    assert sorted(row.query_id for row in completions) == list(range(70))
    assert all(row.answer and row.error is None for row in completions)


def test_summaries_quote_only_positive_and_negative_reviews_of_same_business(
    spark, odd_dir
):
    inputs = PlanInputs(spark, odd_dir)
    reviews_by_id = {
        row.document_id: row for row in inputs.documents("review").collect()
    }
    pain_points_df = insights.business_pain_points(spark, odd_dir)
    weak_topics = collect_sorted(
        pain_points_df.filter("neg_cnt >= pos_cnt"), "business_id", "topic"
    )
    summaries = answers.business_review_summaries(spark, odd_dir).collect()
    assert sorted(row.business_id for row in summaries) == sorted(BUSINESS_IDS)
    for summary in (row for row in summaries if row.source_ids):
        sources = [reviews_by_id[source_id] for source_id in summary.source_ids]
        sentiments = [source.sentiment for source in sources]
        assert "neutral" not in sentiments and sentiments == sorted(
            sentiments, reverse=True
        )
        assert len(summary.praised_topics) == sentiments.count("positive")
        assert set(summary.topics_to_improve) == {
            topic
            for topic in summary.criticized_topics
            if (summary.business_id, topic) in weak_topics
        }
        for source, line in zip(sources, summary.summary.split("\n"), strict=True):
            assert source.business_id == summary.business_id
            assert line.partition("/5):")[2].strip() in source.document_text
