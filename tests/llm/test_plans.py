"""Test the built-in reports against their reference SQL, and the pipeline end to end."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import CLASHING_NAMES, documents, sorted_tuples, random_text
from tests.support import make_df
from townvoice.llm import plans_sql


@pytest.fixture(scope="module")
def database(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    return connection


EDGE_CASE_DOCUMENTS = [
    *[(n, random_text(n, 40), "web") for n in range(4)],
    *[(5, random_text(5, 40), "web")] * 3,
    (None, random_text(0, 40), "web"),
    (None, random_text(6, 40), None),
    (7, None, "web"),
    (8, "", "web"),
    (9, random_text(9, 50_000), "web"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_pipeline_handles_edge_cases_and_resumes(spark, tmp_path, monkeypatch, rows):
    clashing_cols = dict.fromkeys(
        ["score", "n_words", "contaminated", "shard", "slot"], lit("extra")
    )
    docs = documents(
        spark, rows, "doc_id long, text string, source string"
    ).withColumns(clashing_cols)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = make_df(
        spark, "item_id long, text string", [(1, random_text(3, 20)), (None, None)]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    stages = corpus_pipeline.STAGES
    dirs = (str(tmp_path), f"{tmp_path}/work")
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    clean_df = corpus_pipeline.run(spark, *dirs)
    clean_counts = Counter(row.doc_id for row in clean_df.collect())
    assert clean_df.columns == docs.columns
    assert clean_counts == Counter([0, 1, 2, 5, None, 7, 9] if rows else [])

    completed_stages = [(name, None) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[3:])
    result = corpus_pipeline.run(spark, *dirs).collect()
    assert (
        clean_counts
        <= Counter(row.doc_id for row in result)
        <= clean_counts + clean_counts
    )
    assignments = sorted_tuples((row.slot, row.shard) for row in result)
    assert assignments == sorted_tuples(divmod(n, 16) for n in range(len(result)))
    assert all(
        row[name] == "extra" for row in result for name in [*CLASHING_NAMES, "score"]
    )


def test_every_pipeline_stage_takes_effect(
    spark, sample_dir, database, monkeypatch, tmp_path
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(session, docs, data_dir):
            stage_inputs[name] = docs.toPandas()
            return stage(session, docs, data_dir)

        return name, wrapper

    def fetch_ids(query):
        return {row[0] for row in database.sql(query).fetchall()}

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    corpus_pipeline.main([sample_dir, f"{tmp_path}/shards"])
    result = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    raw, filtered, deduped, clean, mixed = stage_inputs.values()
    assert all(
        list(table.columns) == list(raw.columns) for table in stage_inputs.values()
    )

    low_quality_ids, high_quality_ids = (
        fetch_ids(f"SELECT doc_id FROM labels WHERE quality = {label}")
        for label in (0, 1)
    )
    assert len(low_quality_ids & set(filtered.doc_id)) <= 0.05 * len(low_quality_ids)
    assert len(high_quality_ids - set(filtered.doc_id)) <= 0.01 * len(high_quality_ids)
    assert (
        deduped.text.is_unique
        and 0.7 * len(filtered) < len(deduped) < filtered.text.nunique()
    )
    contaminated_ids = fetch_ids(
        f"FROM ({plans_sql.BENCHMARK_CONTAMINATION}) WHERE contaminated"
    )
    assert (
        set(deduped.doc_id)
        > set(clean.doc_id)
        == set(deduped.doc_id) - contaminated_ids
    )
    assert (
        set(mixed.doc_id) < set(clean.doc_id) and mixed.doc_id.value_counts().max() == 2
    )
    assert Counter(result.text) == Counter(mixed.text)
    assert sorted(16 * result.slot + result.shard) == [*range(len(mixed))]
