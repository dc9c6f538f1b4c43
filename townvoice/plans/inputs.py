"""Read input tables from a data directory and build the documents and corpora that plans use."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from townvoice.functions.listings import document_id
from townvoice.functions.ratings import sentiment
from townvoice.jobs.vectors import open_stores
from townvoice.models.encoders import Encoder
from townvoice.operators.corpora import Corpora, Corpus
from townvoice.operators.documents import business_documents, review_documents
from townvoice.operators.embedding import build_vector_table
from townvoice.schemas import BUSINESS, CORPORA, RAW_TABLE, REVIEW, TABLES
from townvoice.sources.raw import read_layer, read_table, get_table_path
from townvoice.sources.stores import get_gold_table, get_vector_store
from townvoice.sources.tables import FILE_COLUMN, Table
from townvoice.sources.workspace import new_temp_path
from townvoice.streaming.arrivals import read_parquet_stream

# Use a fixed load timestamp so that plan output is deterministic.
LOAD_TIME = datetime(2024, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class PlanInputs:
    """Inputs for one plan run over `data_dir`. If `checked`, schemas are validated on read."""

    spark: SparkSession
    data_dir: str
    checked: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if self.checked:
            return read_layer(self.spark, self.path(name), TABLES[name])
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def work_dir(self) -> str:
        """The temporary working directory for this run's output."""
        return new_temp_path(self.spark, "plan")

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return get_table_path(self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a Parquet file stream."""
        return read_parquet_stream(self.spark, self.path(name), TABLES[name])

    def output(self, name: str, key_columns: tuple[str, ...] = ()) -> Table:
        """Return an output table in the working directory."""
        return Table(self.spark, f"{self.work_dir}/{name}", key_columns)

    def source_rows(self, corpus: str) -> DataFrame:
        """Return a corpus's raw rows with the columns a `Corpus` needs for filtering."""
        file_col = col("_metadata.file_name").alias(FILE_COLUMN)
        raw_df = self[RAW_TABLE[corpus]].select("*", document_id(corpus), file_col)
        return (
            raw_df.withColumn("sentiment", sentiment()) if corpus == REVIEW else raw_df
        )

    def describe(self, corpus: str, raw_df: DataFrame) -> DataFrame:
        """Build gold documents from the given raw rows of a corpus."""
        extra_columns = [FILE_COLUMN] if FILE_COLUMN in raw_df.columns else []
        if corpus == BUSINESS:
            return business_documents(raw_df, LOAD_TIME, extra_columns)
        return review_documents(raw_df, self["businesses"], LOAD_TIME, extra_columns)

    def documents(self, corpus: str) -> DataFrame:
        """Build all of a corpus's gold documents from the raw tables."""
        return self.describe(corpus, self[RAW_TABLE[corpus]])

    def stored_documents(self, corpus: str) -> Table:
        """Write a corpus's gold table to the working directory and return it."""
        table = get_gold_table(self.spark, self.work_dir, corpus)
        table.replace(table.arrange(self.documents(corpus)))
        return table

    def vectors(self, corpus: str) -> DataFrame:
        """Return a corpus's precomputed embeddings, keyed by document ID."""
        return self[f"{corpus}_vectors"].select(document_id(corpus), "embedding")

    def indexed_corpus(self, corpus: str) -> Corpus:
        """Return a corpus backed by its precomputed embeddings."""
        build_documents = partial(self.describe, corpus)
        return Corpus(
            corpus, self.source_rows(corpus), self.vectors(corpus), build_documents
        )

    def indexed_corpora(self) -> Corpora:
        """Return both corpora with precomputed embeddings, for requests with a query vector."""
        return Corpora(*map(self.indexed_corpus, CORPORA))

    def built_stores(
        self, encoder: Encoder, corpus_names: Sequence[str] = CORPORA
    ) -> str:
        """Embed each corpus once into its own vector store and return the stores' directory."""
        store_dir = f"{self.work_dir}/stores"
        for corpus in corpus_names:
            store = get_vector_store(self.spark, store_dir, corpus)
            store.replace(
                build_vector_table(store.arrange(self.documents(corpus)), encoder)
            )
        return store_dir

    def encoded_corpora(
        self, encoder: Encoder, corpus_names: Sequence[str] = CORPORA
    ) -> Corpora:
        """Build vector stores with `built_stores` and open them for text-only requests."""
        return open_stores(
            self.spark, self.built_stores(encoder, corpus_names), encoder
        )

    def question_vectors(self) -> DataFrame:
        """Return each search request's query ID and embedding, without its search options."""
        return self["search_requests"].select("query_id", "embedding")

    def review_vectors(self) -> DataFrame:
        """Return the precomputed review embeddings, keyed by review ID."""
        return self["review_vectors"].select("review_id", "embedding")
