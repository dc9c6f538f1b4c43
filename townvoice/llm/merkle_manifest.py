"""Merkle manifests: a root digest for a dataset and an inclusion proof for every row.

Each source has a Merkle tree over its rows, and a top-level tree combines the sources' subroots.
Trees are partitioned into *superblocks*, which are complete subtrees of a fixed height. Superblock
roots are partitioned recursively, so no task holds more than one superblock, regardless of source
size.

In the top-down pass, each superblock is cogrouped with a single row containing all the external
nodes it needs. The task rebuilds the subtree, concatenates the inner and outer parts of each proof,
and recomputes the root from each audited leaf.

A proof is a comma-separated string with one step per level. Each step concatenates sibling digests
from left to right, with ``*`` as a placeholder for the node being proved.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    ifnull,
    lit,
    nvl2,
    octet_length,
    replace,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from townvoice.llm.rows import doc_id_sort_key, with_prefix_sums
from townvoice.operators.distribution import lookup_join, task_count
from townvoice.sources.workspace import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_OWN_PLACE, _NEXT_LEVEL = "*", ","
_NODES_SCHEMA = "tree string, place long, digest string"


@dataclass(frozen=True)
class TreeShape:
    """Children per node (`arity`) and superblock height (`levels`). Only `arity` affects results."""

    arity: int = 3
    levels: int = 7

    def __post_init__(self):
        if self.arity < 2 or self.levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and a superblock a level"
            )

    @property
    def width(self) -> int:
        """The number of nodes at the bottom level of a full superblock."""
        return self.arity**self.levels

    def reduce(self, digests: list[str], superblock_index: int) -> list[list[str]]:
        """Hash `digests` up to a single node and return all levels of the superblock.

        If the first superblock reduces to one node early, it is the entire tree. Any later
        superblock has siblings, so it is hashed further until it matches their height.
        """
        levels = [digests]
        while len(children := levels[-1]) > 1 or (
            superblock_index and len(levels) <= self.levels
        ):
            groups = (
                children[i : i + self.arity]
                for i in range(0, len(children), self.arity)
            )
            levels.append([_sha256("".join(siblings)) for siblings in groups])
        return levels

    def prove(self, levels: list[list[str]], outer_proof: str) -> list[str]:
        """Return the proof for each bottom node of `levels`, given the proof for the top node."""
        proofs = [outer_proof]
        for level in reversed(levels[:-1]):
            parent_proofs, proofs = proofs, []
            for start, suffix in zip(
                range(0, len(level), self.arity), parent_proofs, strict=True
            ):
                siblings = level[start : start + self.arity]
                suffix = suffix and _NEXT_LEVEL + suffix
                for i in range(len(siblings)):
                    proofs.append(
                        "".join([*siblings[:i], _OWN_PLACE, *siblings[i + 1 :], suffix])
                    )
        return proofs


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_root_from_proof(leaf: str, proof: str) -> str:
    """Compute the root from a leaf and its proof. Only the original leaf gives the manifest root."""
    for step in filter(None, proof.split(_NEXT_LEVEL)):
        leaf = _sha256(step.replace(_OWN_PLACE, leaf))
    return leaf


def proof_siblings(proof_col: str = "proof") -> Column:
    """Return a proof's concatenated sibling digests, without placeholders or separators."""
    return replace(replace(proof_col, lit(_OWN_PLACE)), lit(_NEXT_LEVEL))


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<text>``, or ``-`` if null."""

    def encode_field(name: str) -> Column:
        text = col(name).cast("string")
        return ifnull(
            concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


@dataclass(frozen=True)
class _Forest:
    """Traverses node DataFrames with ``tree``, zero-based ``place`` and ``digest`` columns."""

    shape: TreeShape
    tasks: int

    def climb(self, nodes: DataFrame) -> list[DataFrame]:
        """Build tiers bottom-up: `nodes`, their superblock roots, and so on to the tree roots."""
        shape = self.shape

        def compute_block_root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
            (root,) = shape.reduce(
                block.sort_values("place")["digest"].tolist(), key[1]
            )[-1]
            return pd.DataFrame(
                {"tree": block["tree"][:1], "place": key[1], "digest": root}
            )

        tiers = [materialize(nodes)]
        max_index = tiers[0].agg(F.max("place")).first()[0] or 1
        while max_index:
            blocks = self._grouped(tiers[-1]["tree", "place", "digest"], shape.width)
            tiers.append(
                materialize(blocks.applyInPandas(compute_block_root, _NODES_SCHEMA))
            )
            max_index //= shape.width
        return tiers

    def descend(self, tiers: Sequence[DataFrame], parents: DataFrame) -> DataFrame:
        """Build proofs top-down and return the nodes of the lowest tier with their ``proof``.

        A ``found`` leaf, if present, is replaced by the root computed from it and the proof.
        `parents` holds the roots with their own ``proof``. Its other columns propagate unchanged.
        """
        shape = self.shape
        inherited_cols = parents.drop("tree", "place", "digest", "proof").columns

        def add_proofs(
            key: tuple, block: pd.DataFrame, parent_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            block = block.sort_values("place").drop(columns="superblock")
            parent = parent_pdf.iloc[0]
            proofs = shape.prove(
                shape.reduce(block["digest"].tolist(), key[1]), parent["proof"]
            )
            block = block.assign(proof=proofs, **parent[inherited_cols])
            if "found" in block:
                pairs = zip(block["found"].fillna(""), proofs, strict=True)
                block["found"] = [
                    compute_root_from_proof(*pair) if pair[0] else None
                    for pair in pairs
                ]
            return block

        added_fields = [
            StructField(name, StringType()) for name in ("proof", *inherited_cols)
        ]
        for nodes in reversed(tiers):
            cogrouped = self._grouped(nodes, shape.width).cogroup(
                self._grouped(parents, 1)
            )
            parents = cogrouped.applyInPandas(
                add_proofs, StructType([*nodes.schema, *added_fields])
            )
        return parents

    def _grouped(self, nodes: DataFrame, width: int) -> GroupedData:
        # Fix the partition count: AQE would size tasks by the input nodes, not the output proofs.
        keyed = nodes.withColumn("superblock", expr(f"place div {width:d}"))
        return keyed.repartition(self.tasks, "tree", "superblock").groupBy(
            "tree", "superblock"
        )


def _build_leaves(docs: DataFrame, digest: Column) -> DataFrame:
    # Cast ids to string: pandas converts integers with nulls to floats, which corrupts large ids.
    return docs.select(
        doc_id_sort_key().alias("id"),
        col("doc_id").cast("string"),
        col("source").cast("string").alias("tree"),
        digest.alias("digest"),
    )


def _build_proofs(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    forest = _Forest(shape, task_count(leaves))
    one = lit(1)
    *source_tiers, subroots = forest.climb(
        with_prefix_sums(leaves, ["id", "digest"], "tree", place=one)
    )
    sources = subroots.selectExpr("'' AS tree", "digest", "tree AS source")
    *top_tiers, root = forest.climb(with_prefix_sums(sources, ["source"], place=one))

    outer_proofs = forest.descend(
        top_tiers, root.selectExpr("*", "'' AS proof", "digest AS root")
    )
    outer_proofs = outer_proofs.selectExpr(
        "source AS tree", "0L AS place", "proof", "digest AS subroot", "root"
    )
    leaf_proofs = forest.descend(source_tiers, outer_proofs).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    return leaf_proofs.drop("id").withColumnsRenamed(
        {"tree": "source", "digest": "leaf"}
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape | None = None,
) -> DataFrame:
    """Build a Merkle manifest with one row per input row.

    The columns are ``doc_id``, ``source``, ``leaf``, ``place``, ``proof``, ``subroot`` and ``root``.
    Within a source, leaves are sorted by ``doc_id`` (nulls last) and then by digest. Each duplicate
    row gets its own leaf. A null source is a separate source and sorts first. Unlike in other
    modules, null text is distinct from empty text. Columns outside `fields` are ignored, and empty
    input has no root. Text is read once and never shuffled.
    """
    return _build_proofs(
        materialize(_build_leaves(docs, leaf_digest(fields))), shape or TreeShape()
    )


def audit_copy(
    docs: DataFrame,
    copy_df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape | None = None,
) -> DataFrame:
    """Build the manifest of `docs` and check whether each row is unchanged in `copy_df`.

    ``folded_root`` is computed from the original proof and the copy's row with the same ``doc_id``.
    ``verified`` is true if it equals ``root``. For a row missing from the copy, they are null and
    false. If several rows share the id, an unchanged one is used, falling back to the one with the
    smallest digest. Rows that exist only in the copy are not reported, but they do change the root
    of the copy's own manifest.
    """
    digest = leaf_digest(fields)
    return _audit(_build_leaves(docs, digest), _build_leaves(copy_df, digest), shape)


def verify_copy(
    manifest: DataFrame,
    copy_df: DataFrame,
    trusted_root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape | None = None,
) -> DataFrame:
    """Audit a copy like `audit_copy`, using a manifest and `trusted_root` instead of the originals.

    Only the manifest's ``doc_id``, ``source`` and ``leaf`` are read, so it can be distributed without
    its proofs. The manifest may be untrusted: a row is ``verified`` only if its recomputed root
    equals `trusted_root`. If the manifest was tampered with to match a modified copy, every row
    fails. A null or malformed leaf counts as tampering. `fields` and the arity must match those
    used to build the manifest.
    """
    # A malformed leaf could inject extra steps into its siblings' proofs.
    is_digest = col("leaf").rlike(r"\A[0-9a-f]{64}\z")
    manifest_leaves = _build_leaves(
        manifest, when(is_digest, col("leaf")).otherwise("0" * 64)
    )
    audited = _audit(
        manifest_leaves, _build_leaves(copy_df, leaf_digest(fields)), shape
    )
    return audited.withColumn(
        "verified", ifnull(col("folded_root") == trusted_root, lit(False))
    )


def _audit(
    leaves: DataFrame, copy_leaves: DataFrame, shape: TreeShape | None
) -> DataFrame:
    leaves = materialize(leaves)
    copy_leaves = materialize(copy_leaves.select("id", "digest"))
    copy_digests = copy_leaves.selectExpr("digest", "true AS intact").distinct()
    min_digests = copy_leaves.groupBy("id").agg(F.min("digest").alias("other"))
    matched = lookup_join(
        lookup_join(leaves, copy_digests, ["digest"], "id"),
        min_digests,
        ["id"],
        "digest",
    )
    actual_digest = nvl2("intact", "digest", "other").alias("found")
    proofs = _build_proofs(
        materialize(matched.select(*leaves.columns, actual_digest)),
        shape or TreeShape(),
    )
    return proofs.selectExpr(
        *proofs.drop("found").columns,
        "found AS folded_root",
        "found <=> root AS verified",
    )
