"""Run the end-to-end pipeline, from raw tables to stored answers."""

from datetime import datetime

from pyspark.sql import DataFrame

from townvoice.jobs.answers import Answerer, answer_questions
from townvoice.jobs.gold import build_gold_layer
from townvoice.jobs.vectors import build_vector_store, open_stores, verify_vector_store
from townvoice.models.encoders import Encoder
from townvoice.models.generators import Generator
from townvoice.schemas import CORPORA
from townvoice.sources.stores import get_gold_table, get_vector_store


def run_pipeline(
    questions: DataFrame,
    business_path: str,
    review_path: str,
    work_dir: str,
    encoder: Encoder,
    generator: Generator,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build gold tables and vector stores under `work_dir`, verify them, and answer `questions`.

    Rerunning with the same `work_dir` skips completed steps, so use a new directory for new raw
    data. No questions are answered if a store fails verification.
    """
    spark = questions.sparkSession
    gold_dir = f"{work_dir}/gold"
    store_dir = f"{work_dir}/stores"
    build_gold_layer(
        spark, business_path, review_path, gold_dir, as_of, keep_finished=True
    )
    for corpus in CORPORA:
        gold = get_gold_table(spark, gold_dir, corpus)
        store = get_vector_store(spark, store_dir, corpus)
        build_vector_store(gold, store, encoder)
        verify_vector_store(gold, store, encoder)
    corpora = open_stores(spark, store_dir, encoder)
    return answer_questions(
        questions, corpora, Answerer(spark, f"{work_dir}/answers", generator)
    )
