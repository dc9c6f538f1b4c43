"""Tests that importing precomputed vectors into a store shuffles them only once."""

import pytest

from tests.support import before_actions, make_df, physical_plan, collect_sorted
from townvoice.jobs.vectors import import_vectors
from townvoice.operators.corpora import Corpus
from townvoice.operators.embedding import with_arrays
from townvoice.sources.stores import get_vector_store
from townvoice.sources.workspace import materialize


@pytest.mark.parametrize(
    "keep", [materialize, lambda df: df], ids=["ranges", "one file"]
)
def test_import_matches_vectors_to_documents_without_join(spark, tmp_path, keep):
    document_rows = [
        ("a", "copied"),
        ("a", "copied"),
        ("b", None),
        ("unseen", "x"),
        (None, "no id"),
    ]
    vector_rows = [
        ("a", [1.0]),
        ("b", [2.0]),
        ("b", [2.0]),
        ("orphan", [3.0]),
        (None, [4.0]),
    ]
    documents = make_df(
        spark, "document_id string, document_text string", document_rows
    )
    vectors = keep(
        make_df(spark, "document_id string, embedding array<float>", vector_rows)
    )
    store = get_vector_store(spark, str(tmp_path), "review")
    plans = []
    with before_actions(spark, lambda df: plans.append(physical_plan(df))):
        import_vectors(Corpus("review", documents, vectors), store)
    assert collect_sorted(
        with_arrays(store.read()), "document_id", "document_text", "embedding"
    ) == [
        (None, None, [4.0]),
        ("a", "copied", [1.0]),
        ("b", None, [2.0]),
        ("b", None, [2.0]),
        ("orphan", None, [3.0]),
    ]
    (plan,) = plans
    assert "Join" not in plan and "ArrowEvalPython" not in plan.partition("Exchange")[2]
