"""Approximate nearest neighbour index of reviews, built in parts and updated from change feeds.

The index folder holds every table needed for searches and updates::

    business_documents, review_documents   gold tables; partial indexes have only the reviews
    entries                                each document's vector, cell and digest, laid out by cell
    cells                                  each cell's size, centroid and spread
    blocks                                 the centroids used to assign new vectors to cells
    tuning                                 the fraction of entries to score per query
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, ifnull, lit, md5, struct

from townvoice.jobs.changes import apply_changes
from townvoice.jobs.derived import follow, is_current
from townvoice.jobs.search import to_requests_df
from townvoice.models.encoders import Encoder
from townvoice.operators.cell_index import (
    CELL_BITS,
    MAX_MEAN_CELL_ROWS,
    CellIndex,
    SearchBudget,
    cluster_vectors,
    region_count,
    search_cells,
)
from townvoice.operators.cell_upkeep import (
    assign_to_nearest_cells,
    split_cells,
    summarize_blocks,
    summarize_cells,
)
from townvoice.operators.changes import with_change_version
from townvoice.operators.corpora import ENCODED_SCORE_DECIMALS
from townvoice.operators.distribution import lookup_join, spread
from townvoice.operators.documents import business_documents
from townvoice.operators.embedding import embed_questions, embedding_of, require_encoder
from townvoice.operators.recall import TARGET_RECALL, recall_curve, tune_search_params
from townvoice.schemas import BUSINESS, REVIEW
from townvoice.sources.layouts import Keys, ParquetLayout
from townvoice.sources.stores import get_gold_table
from townvoice.sources.tables import Table, union_with_tombstones
from townvoice.sources.workspace import materialize

# Matches for short questions are widely scattered, so they need more candidates than full texts.
QUESTION_EFFORT = SearchBudget(per_root=5, power=2 / 3)

ENTRY_LAYOUT = ParquetLayout(
    ("cell",), ("document_id",), ("embedding",), group_rows=256, file_groups=256
)
CELL_LAYOUT = ParquetLayout(("cell",), bulky=("centre", "spread"), group_rows=1024)

_ENTRY_COLUMNS = ("document_id", "embedding", "digest", "cell")


def target_cell_size(size: int) -> int:
    """Return the target mean cell size for `size` vectors. A cell's capacity is twice that."""
    return min(max(round(0.6 * math.cbrt(size)), 4), MAX_MEAN_CELL_ROWS)


def _digest() -> Column:
    return md5(ifnull("document_text", lit(""))).alias("digest")


@dataclass(frozen=True)
class ReviewIndex:
    """A review index stored in `folder` that embeds documents and questions with `encoder`."""

    spark: SparkSession
    folder: str
    encoder: Encoder

    @property
    def documents(self) -> Table:
        """The gold table of current review documents."""
        return get_gold_table(self.spark, self.folder, REVIEW)

    @property
    def entries(self) -> Table:
        """The index entries, with one row per document."""
        path = f"{self.folder}/entries"
        key = ("document_id",)
        return Table(
            self.spark, path, key, ENTRY_LAYOUT, ("cell",), keeps_deletions=False
        )

    @property
    def cells(self) -> Table:
        """The cell summaries, with one row per non-empty cell."""
        path = f"{self.folder}/cells"
        return Table(self.spark, path, ("cell",), CELL_LAYOUT, keeps_deletions=False)

    @property
    def blocks(self) -> Table:
        """The block summaries as of build time, with one row per block."""
        return Table(self.spark, f"{self.folder}/blocks")

    @property
    def tuning(self) -> Table:
        """The single-row table that stores the result of `tune`."""
        return Table(self.spark, f"{self.folder}/tuning")

    def build(self, documents: DataFrame) -> None:
        """Deduplicate, store, encode and cluster gold review documents, overwriting the index."""
        gold = self.documents
        gold.replace(
            gold.arrange(with_change_version(documents.dropDuplicates(["document_id"])))
        )
        vectors = self._encode(spread(gold.read()))
        num_vectors = vectors.count()
        _, _, assigned = cluster_vectors(
            vectors, region_count(num_vectors), target_cell_size(num_vectors)
        )
        self._store(assigned.select(*_ENTRY_COLUMNS))
        self._describe_cells()
        self.blocks.replace(summarize_blocks(self.cells.read()))

    def combine(
        self,
        parts: Sequence["ReviewIndex"],
        businesses: DataFrame,
        as_of: datetime | None = None,
    ) -> None:
        """Overwrite this index with the union of `parts`, without re-encoding or re-clustering.

        `businesses` are the listings used to build the documents, and are needed for later updates.
        All parts must have been built with this encoder and must have disjoint document ids.
        """
        union_all = partial(
            reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
        )
        entries = []
        cells = []
        blocks = []
        block_offset = 0
        for part in parts:
            require_encoder(part.entries.read(), self.encoder)
            cell = col("cell") + (block_offset << CELL_BITS)
            block = col("block") + block_offset
            entries.append(part.entries.read().withColumn("cell", cell))
            cells.append(
                part._current_cells().withColumns({"cell": cell, "block": block})
            )
            blocks.append(part.blocks.read().withColumn("block", block))
            used_blocks = cells[-1].select("block").union(blocks[-1].select("block"))
            block_offset = (
                used_blocks.agg(F.max("block") + 1).first()[0] or block_offset
            )
        counts = union_all(entries).groupBy("document_id").count()
        if duplicate := counts.filter("count > 1").first():
            raise ValueError(
                f"{duplicate.document_id} is in more than one of the indexes"
            )

        listings = get_gold_table(self.spark, self.folder, BUSINESS)
        listings.replace(
            listings.arrange(with_change_version(business_documents(businesses, as_of)))
        )
        self.documents.replace(
            union_all(part.documents.read(with_deleted=True) for part in parts)
        )
        self._store(
            union_all(entries), all(is_current(p.entries, p.documents) for p in parts)
        )
        self.cells.replace(union_all(cells), self.entries.version())
        self.blocks.replace(union_all(blocks))

    def apply_changes(
        self,
        business_changes: DataFrame,
        review_changes: DataFrame,
        as_of: datetime | None = None,
    ) -> None:
        """Merge both change feeds into the documents, then `refresh`. This is idempotent."""
        require_encoder(self.entries.read(), self.encoder)
        apply_changes(self.folder, business_changes, review_changes, as_of)
        self.refresh()

    def refresh(self) -> None:
        """Incrementally sync the index entries with the documents that have changed.

        New and updated texts are encoded and assigned to the stored centroids, deleted ones are
        removed, and cells that exceed their capacity are split. No other entry is reassigned.
        """
        gold, entries = self.documents, self.entries
        entries.recover()
        self._describe_cells()
        if is_current(entries, gold):
            return
        version = gold.version()
        changes = gold.changes_since(entries.origin())
        documents = gold.read()
        stored = entries.read()
        cells = self.cells.read()
        require_encoder(stored, self.encoder)
        new = documents.select("document_id", _digest().alias("new"))
        old = stored.drop("embedding")
        if changes is not None:
            new, old = map(Keys.of(changes.select("document_id")).select, (new, old))
        joined = new.distinct().join(old, "document_id", "full")
        stale = materialize(joined.filter("new IS DISTINCT FROM digest"))
        stale_keys = Keys.of(stale.select("document_id"))
        encoded = self._encode(
            spread(stale_keys.select(documents).dropDuplicates(["document_id"]))
        )
        upserts = materialize(
            assign_to_nearest_cells(encoded, self.blocks.read(), cells)
        )

        size_deltas = upserts.selectExpr("cell", "1").union(
            stale.selectExpr("cell", "-1").dropna()
        )
        counts = cells.select("cell", "size").union(size_deltas)
        target_size = target_cell_size(counts.agg(F.sum("size")).first()[0] or 0)
        sizes = counts.groupBy("cell").agg(F.sum("size").alias("size"))
        upserted_cells = upserts.select("cell").distinct()
        sizes = materialize(
            sizes.filter(col("size") > 2 * target_size).join(upserted_cells, "cell")
        )
        if (oversized := Keys.of(sizes.select("cell"))).count:
            members = oversized.select(stale_keys.exclude(stored).unionByName(upserts))
            upserts = oversized.exclude(upserts).unionByName(
                split_cells(members, sizes, target_size)
            )
        entries.merge(
            union_with_tombstones(
                upserts, stale.filter("new IS NULL")[["document_id"]]
            ),
            version,
        )
        self._describe_cells()

    def size(self) -> int:
        """Return the number of indexed documents."""
        return self._current_cells().agg(F.sum("size")).first()[0] or 0

    def tune(
        self, sample_questions: DataFrame, recall: float = TARGET_RECALL
    ) -> SearchBudget:
        """Find and save the search budget for `recall`, using exact search on a bounded sample.

        Cells from combined parts overlap, and change feeds make vectors drift from the stored
        centroids. Tuning measures the impact in a single pass over the entries. The budget is never
        below `QUESTION_EFFORT`, and persists across updates until the next `build` or `combine`.
        """
        index = self._cell_index(QUESTION_EFFORT)
        budget = tune_search_params(self._embed(sample_questions), index, recall=recall)
        tuning_df = self.spark.range(0, 1, 1, 1).select(
            lit(budget.share).alias("share")
        )
        self.tuning.replace(tuning_df, self.entries.version())
        return budget

    def effort(self) -> SearchBudget:
        """Return the default search budget, using the tuned value if it is still valid."""
        if self.entries.changes_since(self.tuning.origin()) is None:
            return QUESTION_EFFORT
        return replace(QUESTION_EFFORT, share=self.tuning.read().first().share)

    def recall_curve(self, questions: DataFrame, n: int = 10) -> DataFrame:
        """Measure top-`n` recall against exact search at the default budget and other budgets."""
        return recall_curve(self._embed(questions), self._cell_index(self.effort()), n)

    def search(
        self,
        questions: DataFrame | str,
        n: int = 10,
        effort: SearchBudget | None = None,
    ) -> DataFrame:
        """Return the approximate top `n` documents per question, with ``rank`` and ``score``.

        `questions` is a string or a DataFrame with ``query_id`` and ``question``. Scores are exact,
        and ties are broken by ascending id. Only the vectors in candidate cells and the documents
        for the hits are read.
        """
        index = self._cell_index(effort or self.effort())
        vectors = self._embed(questions)
        hits = materialize(
            search_cells(vectors, index, n, decimals=ENCODED_SCORE_DECIMALS)
        )
        hit_documents = Keys.of(hits.select("document_id")).select(
            self.documents.read()
        )
        enriched = lookup_join(
            hits, hit_documents, ["document_id"], "query_id", "inner"
        )
        return enriched.select(
            *hits.columns, *hit_documents.drop("document_id").columns
        )

    def _cell_index(self, effort: SearchBudget) -> CellIndex:
        entries = self.entries.read()
        kinds = array(struct(col("size").alias("count")))
        require_encoder(entries, self.encoder)
        cells = self._current_cells().withColumn("kinds", kinds)
        return CellIndex(entries.drop("digest"), cells, self.size(), effort)

    def _embed(self, questions: DataFrame | str) -> DataFrame:
        requests = to_requests_df(self.spark, questions).select("query_id", "question")
        return materialize(embed_questions(requests, self.encoder).drop("question"))

    def _encode(self, documents: DataFrame) -> DataFrame:
        embedding = embedding_of("document_text", self.encoder, packed=True)
        return materialize(documents.select("document_id", embedding, _digest()))

    def _store(self, entries: DataFrame, in_sync: bool = True) -> None:
        tagged = entries.withMetadata("embedding", {"encoder": self.encoder.name})
        self.entries.replace(tagged, self.documents.version() if in_sync else None)

    def _describe_cells(self) -> None:
        stored = self.entries.read()

        def compute_cell_updates(changes: DataFrame) -> DataFrame:
            changed_cells = Keys.of(changes.select("cell"))
            summaries = materialize(summarize_cells(changed_cells.select(stored)))
            return union_with_tombstones(
                summaries, changed_cells.rows.subtract(summaries.select("cell"))
            )

        follow(
            self.cells,
            [self.entries],
            lambda: materialize(summarize_cells(stored)),
            compute_cell_updates,
        )

    def _current_cells(self) -> DataFrame:
        """Return the cell summaries, recomputing them if an interrupted job left them stale."""
        if is_current(self.cells, self.entries):
            return self.cells.read()
        return summarize_cells(self.entries.read())
