"""Test that lines duplicated across documents are kept only in the one with the smallest id."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    id_order,
    sorted_tuples,
    random_text,
)
from townvoice.llm.line_dedup import drop_repeated_lines

ROWS = [
    *[
        (500 - n, f"{random_text(n, 4)}\nAll rights reserved\n\nshort")
        for n in range(100)
    ],
    (
        1,
        "twice in the first\nTWICE in the first\nÉté à la plage\n123456789\n😀😀😀😀😀",
    ),
    (2, "\t twice in the FIRST\r\nété à la plage\n123456789\n😀😀😀😀😀\n"),
    (3, "\vÉté à LA plage\f\n\xa0twice in the first"),
    (4, "a repeated row"),
    (4, "a repeated row"),
    (None, "a repeated row\nwithout any id"),
    (None, "without any id"),
    (5, None),
    (6, ""),
    (7, "\n".join(f"line number {n}" for n in range(20_000))),
    (8, "\n".join(f"line number {n}" for n in range(10_000, 30_000))),
]


def reference_line_dedup(min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in ROWS:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(id_order(doc_id))
    duplicates = [
        k
        for k, ids in docs_by_line.items()
        if len(k) >= 10 and len(ids) >= min_documents
    ]
    first_doc_by_line = {k: min(docs_by_line[k]) for k in duplicates}
    for doc_id, text in ROWS:
        lines, doc_key = (text or "").split("\n"), id_order(doc_id)
        kept_lines = [
            line
            for line in lines
            if first_doc_by_line.get(normalize(line), doc_key) == doc_key
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_line_dedup_matches_reference(spark, no_shortcuts, min_documents):
    docs = documents(spark, ROWS)
    deduped_df = drop_repeated_lines(docs, min_documents)
    assert deduped_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_line_dedup(min_documents))


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
