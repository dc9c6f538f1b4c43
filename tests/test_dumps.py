"""Test JSON Lines ingestion. The malformed lines are synthetic test data."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import make_df, collect_sorted
from townvoice.jobs.ingest import ingest_dump
from townvoice.plans import documents
from townvoice.sources.dumps import SCHEMAS, count_line_outcomes, parse_dump
from townvoice.sources.tables import Table

REJECTED = {
    "business": {
        None: "not_one_json_object",
        "": "not_one_json_object",
        "null": "not_one_json_object",
        "7": "not_one_json_object",
        '[{"business_id":"b"}]': "not_one_json_object",
        '{"business_id":"b"': "not_one_json_object",
        '{"business_id":"b","name":"cut off': "not_one_json_object",
        '{"business_id":"b"} and more': "not_one_json_object",
        '{"business_id":"b"}]': "not_one_json_object",
        '{"business_id":"b"},{"business_id":"c"}': "not_one_json_object",
        "{'business_id':'b'}": "not_one_json_object",
        '{"business_id":"b","stars":NaN}': "not_one_json_object",
        "{}": "missing_id",
        '{"business_id":""}': "missing_id",
        '{"BUSINESS_ID":"b"}': "missing_id",
        '{"business_id":7}': "bad_business_id",
        '{"business_id":"b","postal_code":12345}': "bad_postal_code",
        '{"business_id":"b","stars":"4"}': "bad_stars",
        '{"business_id":"b","stars":[4]}': "bad_stars",
        '{"business_id":"b","latitude":1e999}': "bad_latitude",
        '{"business_id":"b","review_count":1.5}': "bad_review_count",
        '{"business_id":"b","review_count":99999999999999999999}': "bad_review_count",
        '{"business_id":"b","is_open":true}': "bad_is_open",
        '{"business_id":"b","hours":"always"}': "bad_hours",
        '{"business_id":"b","attributes":{"WiFi":false}}': "bad_attributes_wifi",
    },
    "review": {
        '{"review_id":"r","date":"2023-02-30 10:00:00"}': "bad_date",
        '{"review_id":"r","date":"2023-02-03 24:00:00"}': "bad_date",
        '{"review_id":"r","date":"2023-02-03"}': "bad_date",
        '{"review_id":"r","date":"2023-2-3 10:00:00"}': "bad_date",
        '{"review_id":"r","date":"2023-02-03 10:00:00\\n"}': "bad_date",
        '{"review_id":"r","date":20230203}': "bad_date",
        '{"review_id":"r","text":{"a":1}}': "bad_text",
    },
}


def make_dump_lines(spark, entity: str, lines):
    return make_df(
        spark, "dump_lines", [(n, entity, line) for n, line in enumerate(lines)]
    )


@pytest.mark.parametrize("entity", REJECTED)
def test_malformed_lines_get_expected_rejection_reason(spark, entity):
    parsed = parse_dump(make_dump_lines(spark, entity, REJECTED[entity]), entity)
    assert dict(collect_sorted(parsed, "line", "reason")) == REJECTED[entity]


def test_values_are_decoded_but_not_cleaned(spark):
    line = """ {"business_id": "b", "name": " Caf\\u00e9 \\ud83d\\ude00", "city": null, "stars": 4,
        "latitude": -1.5e-5, "review_count": 17.0, "votes": [1, {}], "hours_friday": 5,
        "hours": {"MONDAY": "None", "Sunday": null, "Holiday": 3}, "attributes": null} """
    row = (
        parse_dump(make_dump_lines(spark, "business", [line]), "business")
        .first()
        .asDict()
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "business_id": "b",
        "name": " Café 😀",
        "stars": 4.0,
        "latitude": -1.5e-5,
        "review_count": 17,
        "hours_monday": "None",
        "line_id": 0,
    }


def test_every_line_is_stored_superseded_or_quarantined(spark, no_shortcuts, tmp_path):
    raw_lines = [
        '{"review_id":"r","stars":1}',
        '{"review_id":"r","stars":2,"date":"2023-03-12 02:30:00"}',
        '{"review_id":"r","stars":"three"}',
    ]
    lines = make_dump_lines(spark, "review", raw_lines)
    table = Table(spark, f"{tmp_path}/reviews")
    quarantine = Table(spark, f"{tmp_path}/rejected")
    ingest_dump(lines, "review", table, quarantine)
    assert collect_sorted(table.read(), "line_id", "stars", "date") == [
        (1, 2.0, date(2023, 3, 12))
    ]
    assert collect_sorted(quarantine.read()) == [(2, "bad_stars", raw_lines[2])]
    outcomes = count_line_outcomes(parse_dump(lines, "review"), "review")
    assert collect_sorted(outcomes) == [
        ("bad_stars", 1),
        ("stored", 1),
        ("superseded", 1),
    ]


def reference_parse_line(line: str | None, entity: str) -> tuple:
    """Parse a line using the standard library, raising if the line should be rejected."""
    record = {**json.loads(line)}
    for nested in ("hours", "attributes"):
        record |= {
            f"{nested}_{k.lower()}": v
            for k, v in {**(record.get(nested) or {})}.items()
        }
    parsers = {
        "string": lambda value: "" + value,
        "double": lambda value: 0.0 + value,
        "bigint": lambda value: 0 | value,
        "date": lambda value: datetime.strptime(value, "%Y-%m-%d %H:%M:%S").date(),
    }
    values = (
        (record.get(f.name), parsers[f.dataType.simpleString()])
        for f in SCHEMAS[entity]
    )
    return tuple(None if value is None else parse(value) for value, parse in values)


@pytest.mark.parametrize(
    ("entity", "plan"),
    [
        ("business", documents.ingest_business_dump),
        ("review", documents.ingest_review_dump),
    ],
)
def test_dump_ingestion_matches_python_reference(spark, data_root, entity, plan):
    data_dir = str(data_root / "sf0.1")
    lines = pq.read_table(
        f"{data_dir}/dump_lines.parquet", filters=[("entity", "=", entity)]
    )
    latest_by_id = {}
    for line in lines.sort_by("line_id").to_pylist():
        try:
            values = reference_parse_line(line["line"], entity)
        except (TypeError, ValueError):
            continue
        if values[0]:
            latest_by_id[values[0]] = (*values, line["line_id"])
    assert collect_sorted(plan(spark, data_dir)) == sorted(latest_by_id.values())
    outcomes = collect_sorted(documents.dump_line_outcomes(spark, data_dir))
    assert sum(
        count for row_entity, _, count in outcomes if row_entity == entity
    ) == len(lines)
    assert (entity, "stored", len(latest_by_id)) in outcomes
