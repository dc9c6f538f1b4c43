"""Test that merging into a large table shuffles only the changed rows."""

from tests.support import before_actions, physical_plan, rows_read, collect_sorted
from townvoice.sources.layouts import Keys, ParquetLayout
from townvoice.sources.tables import DELETED_COLUMN, Table


def test_merge_copies_unchanged_rows_without_shuffle_and_preserves_data_skipping(
    spark, tmp_path
):
    layout = ParquetLayout(("key",), ("key",), group_rows=1024, file_groups=4)
    table = Table(spark, f"{tmp_path}/large", ("key",), layout)
    initial_df = spark.range(20_000).selectExpr("id AS key", "0 AS value")
    table.replace(table.arrange(initial_df, 20_000))
    changes = spark.range(0, 21_000, 250).selectExpr(
        "id AS key",
        "1 AS value",
        "'edited' AS note",
        f"id % 1000 = 0 AS {DELETED_COLUMN}",
    )
    expected = [
        (key, 0, None) if key % 250 else (key, 1, "edited")
        for key in [*range(20_000), *range(20_000, 21_000, 250)]
        if key % 1000
    ]
    for _ in range(2):
        captured_dfs = []
        with before_actions(spark, captured_dfs.append):
            table.merge(changes)
        plans = [physical_plan(df) for df in captured_dfs if "value" in df.columns]
        assert not [p for p in plans if "Exchange range" in p and "FileScan" in p]
        assert (
            collect_sorted(table.read())
            == collect_sorted(spark.read.parquet(table.path))
            == expected
        )
    assert table.read(with_deleted=True).filter(DELETED_COLUMN).count() == 21
    with rows_read(spark) as rows_scanned:
        assert (
            Keys.of(spark.range(249, 252).toDF("key")).select(table.read()).count() == 3
        )
    assert rows_scanned["large"] <= 1024
