"""Group exact and near-duplicate documents.

Identical texts are collapsed into one node. Nodes are assigned to LSH buckets by the bands of their
ProbMinHash signatures, and candidates get an edge if their exact shingle similarity meets the
threshold. Each group is a connected component of that graph. Candidate pairs are generated only
within tiles of bounded size, in two passes:

1. Each node is compared within one block of each of its one or two largest buckets. This connects
   most of even a very large duplicate cluster, at a cost linear in the cluster's size.
2. Buckets that still contain multiple components are searched exhaustively, skipping pairs within
   their largest component. No bucket is truncated, so an edge is missed only if its texts share
   fewer than ``min_bands`` bands.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from townvoice.llm.near_links import SimilarityConfig, screen, verify
from townvoice.llm.rows import (
    MAX_DOC_ID,
    fingerprint,
    doc_id_sort_key,
    row_fingerprint,
    text_or_empty,
)
from townvoice.llm.words import map_texts
from townvoice.operators.components import connected_components
from townvoice.operators.distribution import (
    broadcast_if_small,
    lookup_join,
    spread,
    task_count,
)
from townvoice.operators.ranking import top_n
from townvoice.sources.workspace import materialize

BLOCK_TEXTS = 512

# Bytes per block slot. Each text's size is rounded up to whole slots, which bounds tile memory.
_PLACE_BYTES = 8 << 10
# The first pass only tries a second bucket above this size; smaller ones would repeat comparisons.
_CROWD = 16
_MIN_BLOCK_TEXTS = 32
_EDGES_SCHEMA = "source long, target long, similarity double"


def _text_key() -> Column:
    return fingerprint(text_or_empty()).alias("text_key")


def _random_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("node", "bucket"), num_blocks)


def _tile(other_block_col: str) -> Column:
    low = least("block", other_block_col)
    high = greatest("block", other_block_col)
    return struct("bucket", low.alias("low"), high.alias("high")).alias("tile")


class _NearDuplicateGrouper:
    """The stages of one deduplication run and the materialized DataFrames they share."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig, block_texts: int):
        self.likeness = config
        self.tasks = task_count(docs)
        num_slots = ceil(octet_length(text_or_empty()) / _PLACE_BYTES).alias("places")
        bands = map_texts(config.sign, "array<long>", 256 << 10).alias("bands")
        self.signed = self._keep(
            spread(docs).select("doc_id", _text_key(), num_slots, bands)
        )
        self.nodes = self._keep(
            self.signed.groupBy("text_key", "places", "bands")
            .agg(F.min(doc_id_sort_key()).alias("id"), count("*").alias("copies"))
            .sortWithinPartitions("id", "text_key")
            .withColumn("node", monotonically_increasing_id())
        )
        self.members = self._memberships()

        candidates = self._keep(
            self.nodes.join(self.members.filter("choice = 1"), "node", "left_semi")
        )
        num_candidates = candidates.count()
        texts = docs.select(_text_key(), text_or_empty().alias("text")).dropDuplicates(
            ["text_key"]
        )
        texts = texts.join(
            broadcast_if_small(candidates[["text_key"]], num_candidates),
            "text_key",
            "left_semi",
        )
        self.signatures = candidates.select("node", "bands")
        self.contenders = self._keep(
            texts.join(candidates, "text_key")["node", "bands", "text"]
        )

        # Larger blocks are replicated to fewer tiles, but cap them at a task's share to avoid skew.
        texts_per_task = num_candidates // int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.block_texts = min(block_texts, max(_MIN_BLOCK_TEXTS, texts_per_task))

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize and coalesce `df`. It is far smaller than the input, so needs no more tasks."""
        return materialize(df).coalesce(self.tasks)

    def _memberships(self) -> DataFrame:
        """Return each node's shared buckets, ranked in ``choice`` from the largest (``home``)."""
        entries = self.nodes.select("node", "places", explode("bands").alias("bucket"))
        bucket_sizes = (
            entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
        )
        # Both sides are shuffled only for this join, which lets AQE split skewed buckets.
        memberships = entries.join(self._keep(bucket_sizes), "bucket")
        node_window = Window.partitionBy("node")
        ranked = memberships.select(
            "*",
            count("*").over(node_window).alias("shared_bands"),
            F.max(struct("crowd", "bucket")).over(node_window).alias("home"),
            row_number()
            .over(node_window.orderBy(desc("crowd"), "bucket"))
            .alias("choice"),
        )
        return self._keep(ranked.filter(col("shared_bands") >= self.likeness.min_bands))

    def _first_tiles(self) -> DataFrame:
        rank = col("choice")
        selected = self.members.filter(
            (rank == 1) | (rank == 2) & (col("crowd") > _CROWD)
        )
        num_blocks = ceil(F.sum("places") / self.block_texts).alias("blocks")
        return (
            selected.join(
                self._keep(selected.groupBy("bucket").agg(num_blocks)), "bucket"
            )
            .withColumn("block", _random_block("blocks"))
            .select("node", col("node").alias("component"), "block", _tile("block"))
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, flagging the largest component as ``is_main``.

        A duplicate cluster fills one bucket per band. Buckets with the same main component and
        ``home`` bucket are merged, so its texts are shuffled once instead of once per band.
        """
        component_sizes = members.groupBy("bucket", "component").agg(
            F.sum("places").alias("places"), F.max("home").alias("home")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            count("*").alias("components"),
            F.max(struct("places", "component", "home")).alias("main"),
        )
        merged = members.join(
            self._keep(buckets.filter("components > 1")), "bucket"
        ).select(
            xxhash64("main.component", "main.home").alias("bucket"),
            (col("component") == col("main.component")).alias("is_main"),
            "node",
            "component",
            "places",
        )
        return self._keep(merged.distinct())

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each merged bucket, except within its main component."""
        bucket_sizes = members.groupBy("bucket").agg(
            F.sum("places").alias("total"),
            F.sum(when(col("is_main"), col("places"))).alias("main"),
        )
        is_large = col("total") > self.block_texts
        main_slots = when(is_large, col("main")).otherwise(0)
        main_blocks = ceil(main_slots / self.block_texts)
        other_blocks = ceil((col("total") - main_slots) / self.block_texts)
        in_main_block = is_large & col("is_main")
        block = when(in_main_block, other_blocks + _random_block(main_blocks))
        blocks_to_compare = when(in_main_block, other_blocks).otherwise(
            other_blocks + main_blocks
        )
        return (
            members.join(self._keep(bucket_sizes), "bucket")
            .join(self.signatures, "node")
            .withColumn("block", block.otherwise(_random_block(other_blocks)))
            .withColumn("met", explode(sequence(lit(0), blocks_to_compare - 1)))
            .select("node", "component", "block", _tile("met"), "bands")
        )

    def _by_tile(
        self, df: DataFrame, kernel: Callable, schema: StructType | str
    ) -> DataFrame:
        partitioned = df.repartition(2 * self.tasks, "tile").sortWithinPartitions(
            "tile", "node"
        )
        return partitioned.mapInArrow(partial(kernel, self.likeness), schema)

    def _links(self, tiles: DataFrame) -> DataFrame:
        with_texts = tiles.join(self.contenders, "node")
        return self._keep(self._by_tile(with_texts, verify, _EDGES_SCHEMA))

    def _with_components(self, df: DataFrame, edges: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's node. An isolated node forms its own component."""
        endpoints = (col(name).cast("string") for name in ("source", "target"))
        components = connected_components(
            edges.select(lit(0).alias("region"), *endpoints)
        )
        labels = components.select(col("node").cast("long"), "component")
        component_id = coalesce("component", col("node").cast("string"))
        return self._keep(
            df.join(labels, "node", "left").withColumn("component", component_id)
        )

    @cached_property
    def links(self) -> DataFrame:
        """Verified edges with their ``similarity``, sufficient to connect every group."""
        edges = self._links(self._first_tiles())
        members = self._with_components(
            self.members["node", "places", "bucket", "home"], edges
        )
        tiles = self._remaining_tiles(self._unsettled(members))
        return edges.union(
            self._links(self._by_tile(tiles, screen, tiles.drop("bands").schema))
        )

    def partners(self) -> DataFrame:
        """Return the ``similarity`` and ``partner`` id of each connected ``node``'s best match."""
        both_directions = "stack(2, source, target, target, source) AS (node, other)"
        best = F.max(struct("similarity", "other")).alias("best")
        best_edges = (
            self.links.selectExpr(both_directions, "similarity")
            .groupBy("node")
            .agg(best)
        )
        partner_ids = self.nodes.selectExpr("node AS other", "id AS partner")
        matches = lookup_join(
            best_edges.select("node", "best.*"), partner_ids, ["other"], "node"
        )
        return matches.drop("other")

    def texts(self) -> DataFrame:
        """Return each ``text_key`` with its ``group_size`` and the group's ``first`` id and key."""
        texts = self._with_components(
            self.nodes["node", "text_key", "id", "copies"], self.links
        )
        groups = texts.groupBy("component").agg(
            F.min(struct("id", "text_key")).alias("first"),
            F.sum("copies").alias("group_size"),
        )
        return lookup_join(texts, groups, ["component"], "node").drop(
            "component", "copies"
        )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``group_id`` (the group's smallest id) and ``group_size``.

    Shingles are n-grams of whitespace-delimited words, ASCII case-insensitive and weighted by
    frequency. A text with fewer words than a shingle forms a single shingle. A text with no words
    is grouped only with identical texts, and null is treated as empty. ``group_size`` counts rows,
    and ``group_id`` is null if no row in the group has an id. `block_texts` bounds the tile size
    and does not affect the groups.

    ``partner_id`` and ``similarity`` explain why a row is in its group. An exact duplicate
    references the smallest id with the same text, at similarity 1. The row with that id references
    its most similar verified match, or has nulls if there is none. Texts that are already connected
    are not compared, so the group may contain a closer match, and a different tiling may produce a
    different partner.
    """
    grouper = _NearDuplicateGrouper(docs, config, block_texts)
    doc_keys = grouper.signed.select("doc_id", "text_key")
    texts = grouper.texts().join(grouper.partners(), "node", "left")
    is_exact_duplicate = doc_id_sort_key() > col("id")
    partner = when(is_exact_duplicate, col("id")).otherwise(col("partner"))
    return lookup_join(doc_keys, texts, ["text_key"], "doc_id").select(
        "doc_id",
        nullif(col("first.id"), lit(MAX_DOC_ID)).alias("group_id"),
        "group_size",
        nullif(partner, lit(MAX_DOC_ID)).alias("partner_id"),
        when(is_exact_duplicate, 1.0)
        .otherwise(F.round("similarity", 9))
        .alias("similarity"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the `near_duplicate_groups`."""
    texts = _NearDuplicateGrouper(docs, config, block_texts).texts()
    duplicate_keys = texts.filter(col("text_key") != col("first.text_key")).select(
        "text_key"
    )
    sort_keys = [doc_id_sort_key().alias("id"), row_fingerprint(docs).alias("row_key")]
    keyed_docs = docs.select(_text_key(), *sort_keys, struct("*").alias("row"))
    unique_docs = top_n(keyed_docs, ["text_key"], ["id", "row_key"], 1)
    return unique_docs.join(duplicate_keys, "text_key", "left_anti").select("row.*")
