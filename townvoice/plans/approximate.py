"""Approximate search plans that trade a little recall for much lower compute or storage cost."""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from townvoice.jobs.indexes import read_cell_index, write_cell_index
from townvoice.jobs.review_index import ReviewIndex
from townvoice.models.encoders import word_encoder
from townvoice.operators import filtered_search
from townvoice.operators.cell_index import (
    CellIndex,
    approximate_neighbors,
    search_cells,
)
from townvoice.operators.compression import compress_vectors, search_compressed
from townvoice.operators.documents import distinct_reviews
from townvoice.operators.recall import recall_curve
from townvoice.operators.slicing import slice_corpus
from townvoice.plans.inputs import LOAD_TIME, PlanInputs
from townvoice.schemas import REVIEW
from townvoice.sources.stores import get_gold_table

INDEX_RANGES = 4


def _build_tuned_index(
    inputs: PlanInputs, vectors_df: DataFrame, corpus: str
) -> CellIndex:
    """Build a cell index with search effort tuned on a bounded sample of the input requests."""
    path = f"{inputs.work_dir}/{corpus}"
    write_cell_index(vectors_df, path, inputs.question_vectors())
    return read_cell_index(inputs.spark, path)


def approximate_review_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 reviews per request from a stored cell index."""
    inputs = PlanInputs(spark, data_dir)
    index = _build_tuned_index(inputs, inputs.review_vectors(), REVIEW)
    return search_cells(inputs.question_vectors(), index, 10)


def index_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the review cell index's recall@10 over all requests, by number of vectors scored."""
    inputs = PlanInputs(spark, data_dir)
    return recall_curve(
        inputs.question_vectors(),
        _build_tuned_index(inputs, inputs.review_vectors(), REVIEW),
    )


def approximate_filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search stored indexes for a full approximate top-k list matching each request's filters."""
    inputs = PlanInputs(spark, data_dir)
    indexes = {
        corpus.kind: _build_tuned_index(
            inputs, corpus.filterable_vectors(), corpus.kind
        )
        for corpus in inputs.indexed_corpora()
    }
    hits_df = filtered_search.approximate_filtered_search(
        inputs["search_requests"], indexes
    )
    return hits_df.select("query_id", "rank", "document_id", "score")


def review_index_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 documents per request from a merged and updated index.

    Four review ranges are indexed in parallel to simulate separate jobs. The partial indexes are
    merged, and both change feeds are applied to the result. Search effort is then tuned on a
    bounded sample of the requests.
    """
    inputs = PlanInputs(spark, data_dir)
    encoder = word_encoder()
    gold_table = get_gold_table(spark, inputs.work_dir, REVIEW)
    gold_table.replace(
        gold_table.arrange(inputs.describe(REVIEW, distinct_reviews(inputs["reviews"])))
    )
    range_size = max(math.ceil(gold_table.read().count() / INDEX_RANGES), 1)

    @inheritable_thread_target(spark)
    def build_partial_index(range_id: int) -> ReviewIndex:
        partial_index = ReviewIndex(
            spark, f"{inputs.work_dir}/range-{range_id}", encoder
        )
        partial_index.build(
            slice_corpus(gold_table.read(), range_size, range_id * range_size).drop(
                "position"
            )
        )
        return partial_index

    with ThreadPoolExecutor(INDEX_RANGES) as pool:
        partial_indexes = list(pool.map(build_partial_index, range(INDEX_RANGES)))
    index = ReviewIndex(spark, f"{inputs.work_dir}/index", encoder)
    index.combine(partial_indexes, inputs["businesses"], LOAD_TIME)
    index.apply_changes(inputs["business_changes"], inputs["review_changes"], LOAD_TIME)
    index.tune(inputs["search_requests"])
    indexed_count_col = lit(index.size()).cast("long").alias("indexed_count")
    return index.search(inputs["search_requests"]).select(
        "query_id",
        "rank",
        "document_id",
        "score",
        "business_name",
        "document_text",
        indexed_count_col,
    )


def compressed_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 reviews per request from a vector store with 4x compression."""
    inputs = PlanInputs(spark, data_dir)
    store = inputs.output("compressed_review_vectors")
    store.replace(compress_vectors(inputs.review_vectors()))
    return search_compressed(inputs.question_vectors(), store.read(), 10)


def approximate_business_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbors per business across the whole directory."""
    return approximate_neighbors(PlanInputs(spark, data_dir)["business_vectors"])
