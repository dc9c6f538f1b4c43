"""Natural-language search over a directory of vector stores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from townvoice.jobs.vectors import open_stores
from townvoice.models.encoders import Encoder
from townvoice.operators.search import semantic_search
from townvoice.schemas import SEARCH_OPTIONS
from townvoice.sources.tables import compute_fingerprint

Option = str | float | None
# Maps requests and corpora to ranked hits, e.g. `semantic_search` or `prefiltered_hits`.
Retriever = Callable[..., DataFrame]


def to_requests_df(
    spark: SparkSession, questions: DataFrame | str, **options: Option
) -> DataFrame:
    """Build search requests from a string or a DataFrame with ``query_id`` and ``question``.

    `options` apply to every request; those set to None are ignored. A single question gets a
    deterministic id from its text and options, so repeating it finds the stored answer. The id is
    negative to avoid collisions with ids supplied in DataFrames.
    """
    overrides = {name: value for name, value in options.items() if value is not None}
    if unknown := options.keys() - set(SEARCH_OPTIONS.names):
        raise TypeError(f"unknown search options: {', '.join(sorted(unknown))}")
    if isinstance(questions, str):
        generated_id = -int(
            compute_fingerprint(questions, sorted(overrides.items()))[:15], 16
        )
        query_id = lit(generated_id).cast("long").alias("query_id")
        questions = spark.range(0, 1, 1, 1).select(
            query_id, lit(questions).alias("question")
        )
    return questions.withColumns(
        {
            name: lit(value).cast(SEARCH_OPTIONS[name].dataType)
            for name, value in overrides.items()
        }
    )


def text_search(
    spark: SparkSession,
    questions: DataFrame | str,
    store_dir: str,
    encoder: Encoder,
    *,
    retrieve: Retriever = semantic_search,
    **options: Option,
) -> DataFrame:
    """Return ranked hits for each question. The stores must have been built with `encoder`."""
    requests = to_requests_df(spark, questions, **options)
    return retrieve(requests, open_stores(spark, store_dir, encoder))
