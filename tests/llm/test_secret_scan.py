"""Tests for secret detection offsets and ownership-based classification.

All credentials in this module are fake.
"""

import hashlib
import re

from tests.llm.corpus import documents, sorted_tuples, random_text
from townvoice.llm.secret_scan import scan_secrets

CODE_SCHEMA = "doc_id long, text string, account string, project string"
HEX_TOKEN = "3f9a0c7d41be5286" * 2
AWS_ACCESS_KEY = "AKIA" + "Q7W2E9R4T1Y6U3I8"
OPAQUE_TOKEN = "zq_7Hk2Lm9Xp4Rt6Vw8Yb3Nc"


def findings(spark, rows):
    scanned_df = scan_secrets(
        documents(spark, rows, CODE_SCHEMA), owner="account", repository="project"
    )
    return [
        (row.doc_id, list(map(tuple, row.findings))) for row in scanned_df.collect()
    ]


def test_ownership_separates_examples_from_live_credentials(spark, no_shortcuts):
    rows = [(n, AWS_ACCESS_KEY, f"owner{n % 50}", f"project{n}") for n in range(100)]
    rows += [
        (100, HEX_TOKEN, "a", "one"),
        (101, HEX_TOKEN, "a", "two"),
        (101, HEX_TOKEN, "a", "two"),
    ]
    rows += [
        (102, "secret=Zx81-kq0p", "a", "one"),
        (103, "token:Zx81-kq0p", None, None),
    ]
    rows += [(104, "password=changeme", "a", "one"), (105, OPAQUE_TOKEN, "b", "one")]
    rows += [(106 + n, OPAQUE_TOKEN[::-1], f"owner{n}", "one") for n in range(3)]
    actual = findings(spark, rows)
    findings_by_id = dict(actual)
    assert len(actual) == len(rows)
    assert findings_by_id[7] == [(0, 20, "access", 50, 100, "example")]
    assert findings_by_id[101] == [(0, 32, "hex", 1, 2, "live")]
    assert findings_by_id[103] == [(6, 15, "assign", 2, 2, "shared")]
    assert findings_by_id[104] == [(9, 17, "assign", 1, 1, "placeholder")]
    assert findings_by_id[105] == [(0, 24, "opaque", 1, 1, "live")]
    assert findings_by_id[106] == []


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None, "a", "p"),
        (2, "", None, None),
        (None, f"{long_text} {HEX_TOKEN}", None, None),
    ]
    trailing_finding = (len(long_text) + 1, len(long_text) + 33, "hex", 1, 1, "live")
    assert sorted_tuples(findings(spark, rows)) == [
        (1, []),
        (2, []),
        (None, [trailing_finding]),
    ]
    assert findings(spark, []) == []


def test_whole_matches_include_key_name_and_are_classified_by_value(spark):
    rows = [
        (1, f"é api_key = '{OPAQUE_TOKEN}'", "a", "one"),
        (2, f"Token:{OPAQUE_TOKEN}", "b", "one"),
    ]
    scanned_df = scan_secrets(
        documents(spark, rows, CODE_SCHEMA), "account", "project", whole_matches=True
    )
    assert {
        row.doc_id: list(map(tuple, row.findings)) for row in scanned_df.collect()
    } == {
        1: [(2, 37, "assign", 2, 2, "shared")],
        2: [(0, 30, "assign", 2, 2, "shared")],
    }
