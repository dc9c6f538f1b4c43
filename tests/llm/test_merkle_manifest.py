"""Test the manifest against a reference Merkle tree built level by level in memory."""

import hashlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, id_order, sorted_tuples, random_text
from townvoice.llm.merkle_manifest import (
    TreeShape,
    audit_copy,
    build_manifest,
    compute_root_from_proof,
    proof_siblings,
    verify_copy,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
ROWS = [
    *[(n, "web", "en", n, random_text(n, 3)) for n in range(82)],
    *[(100 + n, "Books", None, None, "one\ntwo") for n in range(9)],
    *[(200, "é", "fr", 1, "repeated")] * 10,
    (2**62 + 1, "\U0001f600", "en", 0, ""),
    (None, "\U0001f600", "en", 0, None),
    (301, "￮", "-", -1, random_text(0, 100_000)),
    (302, "", "", 0, "-"),
    (303, None, None, None, None),
    (None, None, None, None, None),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_leaf_digest(row: tuple) -> str:
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each node's proof: its left and right sibling digests at every level."""
    proofs, indices = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % arity
            proof.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            sha256("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        indices = [index // arity for index in indices]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return each row with its leaf digest, subroot, root and inclusion proof."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    source_groups = [
        sorted(
            (r for r in rows if r[1] == source),
            key=lambda r: (id_order(r[0]), reference_leaf_digest(r)),
        )
        for source in sources
    ]
    trees = [
        reference_merkle_tree([reference_leaf_digest(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, reference_leaf_digest(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def reference_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha256(left + digest + right)
    return digest


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 2), TreeShape(2, 2)])
def test_manifest_matches_reference_for_any_superblock_size(spark, no_shortcuts, shape):
    clashing_cols = dict.fromkeys(
        ["leaf", "root", "proof", "tree", "place", "digest"], lit(1)
    )
    manifest = build_manifest(
        documents(spark, ROWS, DOCS_SCHEMA).withColumns(clashing_cols), shape=shape
    )
    actual = manifest[
        "doc_id", "leaf", "subroot", "root", proof_siblings(), "proof"
    ].collect()
    assert sorted_tuples(row[:5] for row in actual) == sorted_tuples(
        (row[0], *digests, "".join(map("".join, proof)))
        for row, *digests, proof in reference_manifest(ROWS, shape.arity)
    )
    assert all(
        compute_root_from_proof(row.leaf, row.proof) == row.root for row in actual
    )


def test_audit_detects_modified_and_missing_rows(spark, no_shortcuts):
    modified_row = (5, "web", "en", 5, "made up to differ")
    copy_rows = [modified_row if row[0] == 5 else row for row in ROWS if row[0] != 302]
    tables = (documents(spark, rows, DOCS_SCHEMA) for rows in (ROWS, copy_rows))
    audit = audit_copy(*tables, shape=TreeShape(3, 3)).collect()
    (proof,) = (proof for row, *_, proof in reference_manifest(ROWS) if row[0] == 5)
    failed = {row.doc_id: row.folded_root for row in audit if row.verified is False}
    assert failed == {
        5: reference_root_from_proof(reference_leaf_digest(modified_row), proof),
        302: None,
    }
    assert (
        sum(row.verified and row.folded_root == row.root for row in audit)
        == len(ROWS) - 2
    )


def test_verify_copy_checks_untrusted_manifest_against_root(spark):
    def get_verified_ids(
        manifest_rows: list[tuple], copy_rows: list[tuple]
    ) -> list[tuple]:
        manifest_df = documents(
            spark, manifest_rows, "doc_id long, source string, leaf string"
        )
        result_df = verify_copy(
            manifest_df, documents(spark, copy_rows, DOCS_SCHEMA), root
        )
        return sorted_tuples(result_df.filter("verified").select("doc_id").collect())

    root = reference_manifest(ROWS)[0][3]
    copy_rows = [
        (5, "web", "en", 5, "made up to differ") if row[0] == 5 else row for row in ROWS
    ]
    authentic, forged = (
        [(*row[:2], reference_leaf_digest(row)) for row in rows]
        for rows in (ROWS, copy_rows)
    )
    assert get_verified_ids(authentic, copy_rows) == sorted_tuples(
        row[:1] for row in ROWS if row[0] != 5
    )
    assert get_verified_ids(forged, copy_rows) == []
    assert (
        get_verified_ids([(0, "web", None), (1, "web", "*,*"), *authentic[2:]], ROWS)
        == []
    )


def test_single_row_and_empty_input(spark):
    (row,) = build_manifest(documents(spark, ROWS[:1], DOCS_SCHEMA)).collect()
    assert (row.leaf, row.subroot, row.root, row.proof) == (
        *[reference_leaf_digest(ROWS[0])] * 3,
        "",
    )
    empty_df = documents(spark, [], DOCS_SCHEMA)
    assert audit_copy(empty_df, empty_df).collect() == []
