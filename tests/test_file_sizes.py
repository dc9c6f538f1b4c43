"""Test that sorting and writing a table is split across multiple tasks."""

from tests.support import list_data_files
from townvoice.jobs.answers import Answerer
from townvoice.sources import layouts
from townvoice.sources.stores import get_gold_table


def test_large_answer_merge_writes_multiple_files_on_one_core(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "task_slots", lambda _: 1)
    table = Answerer(spark, f"{tmp_path}/answers").table
    table.merge(spark.range(40_000).toDF("query_id"))
    assert len(list_data_files(table)) == 3 and table.read().count() == 40_000


def test_merge_uses_all_cores_when_output_would_fit_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "task_slots", lambda _: 4)
    gold = get_gold_table(spark, str(tmp_path), "business")
    documents = spark.range(20_000).selectExpr(
        "string(id) document_id", "string(id) business_id"
    )
    gold.replace(documents.coalesce(1))
    gold.merge(documents.limit(1))
    assert len(list_data_files(gold)) == 4 and gold.read().count() == 20_000
