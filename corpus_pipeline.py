"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
Every stage treats null text as empty, processes long texts without truncation, accepts extra
columns with any name, and returns an empty result for empty input.

Run it as ``python corpus_pipeline.py <data dir> <new output dir>``, or with ``spark-submit``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from townvoice.llm.decontamination import drop_contaminated
from townvoice.llm.mixing import mix_sources
from townvoice.llm.near_dedup import drop_near_duplicates
from townvoice.llm.plans import RECIPE, SHARDS, quality_model, read_corpus_table
from townvoice.llm.quality import drop_low_quality
from townvoice.llm.sharding import assign_shards, write_shards
from townvoice.session import build_session
from townvoice.sources import files
from townvoice.sources.workspace import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels.

    Scores depend only on the text, so identical texts are kept or dropped together. If there are
    no labelled rows, all documents are kept.
    """
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group (nulls last).

    Identical rows also count as duplicates, so at most one of them is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words.

    A text with no words is never contaminated. Rows are checked independently, regardless of id.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null is treated as its own source. Duplicate rows are sampled individually, and ties in size
    are broken by id.
    """
    return mix_sources(docs, RECIPE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a ``shard`` and ``slot`` in the training order.

    Rows with duplicate or null ids are distinguished by their content. Existing ``shard`` and
    ``slot`` columns are overwritten.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed to `work_dir` as Parquet and read back by the next stage,
    so losing an executor recomputes at most part of one stage. `work_dir` defaults to a new shared
    directory. Reuse it to resume an interrupted run on the same data, skipping completed stages.
    """
    work_dir = work_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        attempts = (
            f"{work_dir}/{entry}" for entry in files.names(spark, work_dir, f"{name}-*")
        )
        stage_dir = next(
            (path for path in attempts if files.exists(spark, f"{path}/_SUCCESS")), None
        )
        if not stage_dir:
            stage_dir = f"{work_dir}/{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="new folder for the shards")
    parser.add_argument(
        "--master", help="like local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--work-dir", help="shared folder from which a stopped run goes on"
    )
    args = parser.parse_args(argv)
    write_shards(
        run(build_session(args.master), args.data_dir, args.work_dir), args.output_dir
    )


if __name__ == "__main__":
    main()
