"""Key sets too large to broadcast filter a table without shuffling all non-matching rows."""

import pytest

from tests.support import make_df, physical_plan, collect_sorted
from townvoice.sources import layouts
from townvoice.sources.layouts import PUSHED_KEYS_SETTING, Keys
from townvoice.sources.tables import DELETED_COLUMN, Table


@pytest.fixture(autouse=True)
def few_keys_are_many(monkeypatch, configure):
    monkeypatch.setattr(layouts, "MAX_BROADCAST_KEYS", 2)
    configure({PUSHED_KEYS_SETTING: "2"})


@pytest.mark.parametrize("slots", [1, 1024], ids=["clogged", "roomy"])
def test_bitmap_prefilter_does_not_change_results(spark, monkeypatch, slots):
    monkeypatch.setattr(layouts, "_SIEVE_SLOTS", slots)
    values = [None, *sorted([*range(200), 3, 4])]
    key_values = range(0, 300, 3)
    df = make_df(spark, "key long", [(value,) for value in values])
    keys = Keys.of(
        make_df(spark, "key int", [(value,) for value in (None, *key_values)])
    )
    assert collect_sorted(keys.select(df)) == [
        (value,) for value in values if value in key_values
    ]
    assert collect_sorted(keys.exclude(df)) == [
        (value,) for value in values if value not in key_values
    ]
    assert keys.select(keys.exclude(df)).isEmpty()
    assert (
        "_bits"
        in physical_plan(keys.select(df)).partition("Exchange hashpartitioning")[2]
    )


def test_merge_with_many_keys_preserves_unmatched_rows(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", ("id",), tracked=("id",))
    table.replace(spark.range(50).selectExpr("id", "0 AS value"))
    table.merge(
        spark.range(40, 60).selectExpr(
            "id", "1 AS value", f"id = 45 AS {DELETED_COLUMN}"
        )
    )
    assert collect_sorted(table.read()) == [
        (n, int(n >= 40)) for n in range(60) if n != 45
    ]
