"""Test that deduplication shuffles only rows with duplicate keys."""

import pytest

from tests.support import before_actions, make_df, collect_sorted
from townvoice.jobs.vectors import import_vectors
from townvoice.operators.corpora import Corpus
from townvoice.sources import layouts
from townvoice.sources.stores import get_vector_store
from townvoice.sources.workspace import materialize


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    children = map(plan.children().apply, range(plan.children().size()))
    count = sum(count_shuffled_rows(child) for child in children)
    if plan.nodeName() == "Exchange":
        count += plan.metrics().apply("shuffleRecordsWritten").value()
    return count


def test_import_deduplicates_documents_before_shuffle(spark, tmp_path):
    ids = spark.range(0, 3000, 1, 4).selectExpr("string(least(id, 999)) AS document_id")
    documents = materialize(ids.selectExpr("*", "md5(document_id) AS document_text"))
    vectors = materialize(ids.distinct().selectExpr("*", "array(1F) AS embedding"))
    store = get_vector_store(spark, str(tmp_path), "review")
    captured_dfs = []
    with before_actions(spark, captured_dfs.append):
        import_vectors(Corpus("review", documents, vectors), store)
    (written_df,) = (df for df in captured_dfs if "document_text" in df.columns)
    assert len(written_df.collect()) == 1000
    # Each document and vector is shuffled once, plus at most one duplicate per task.
    assert (
        2000
        <= count_shuffled_rows(written_df._jdf.queryExecution().executedPlan())
        <= 2004
    )
    assert collect_sorted(store.read(), *documents.columns) == collect_sorted(
        documents.distinct()
    )


@pytest.mark.parametrize(("listed", "broadcast"), [(10, 10), (0, 10), (0, 0)])
def test_deduplicate_keeps_one_row_per_key_including_null(
    spark, configure, monkeypatch, listed, broadcast
):
    configure({layouts.PUSHED_KEYS_SETTING: str(listed)})
    monkeypatch.setattr(layouts, "MAX_BROADCAST_KEYS", broadcast)
    rows = [("a", 1), (None, 2), ("b", None), ("a", 1), (None, 2), ("c", 1)]
    deduplicated = layouts.deduplicate_by_key(
        materialize(make_df(spark, "key string, n int", rows)), "key"
    )
    assert collect_sorted(deduplicated) == [(None, 2), ("a", 1), ("b", None), ("c", 1)]
