"""Tests for table storage, raw data readers and the shared working directory."""

from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    list_data_files,
    make_df,
    physical_plan,
    rows_read,
    collect_sorted,
)
from townvoice.schemas import REVIEWS
from townvoice.sources import files
from townvoice.sources.layouts import PUSHED_KEYS_SETTING, Keys, ParquetLayout
from townvoice.sources.raw import SchemaError, conform_to_schema, read_layer
from townvoice.sources.tables import DELETED_COLUMN, SIGN_COLUMN, Table
from townvoice.sources.workspace import new_temp_path, get_shared_dir


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/not/yet there", ("key",), tracked=("key", "value"))


def rows(spark, **values: int | None):
    """Build a DataFrame with one row per key. A value of None marks the key as deleted."""
    records = [(key, value, value is None) for key, value in values.items()]
    return make_df(
        spark, f"key string, value int, {DELETED_COLUMN} boolean", records
    ).coalesce(1)


def content(table: Table) -> dict:
    return dict(collect_sorted(table.read()))


def read_as_external_reader(table: Table) -> dict:
    """Read the table as plain Parquet, checking that Spark and PyArrow agree and keys are unique."""
    records = collect_sorted(table.spark.read.parquet(table.path))
    assert (
        sorted(zip(*pq.read_table(table.path).to_pydict().values(), strict=True))
        == records
    )
    assert len(dict(records)) == len(records)
    return dict(records)


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_same_table_and_retains_old_files(spark, table):
    table.replace(rows(spark, a=1))
    table.replace(table.read().withColumn("value", col("value") + 1))
    assert content(table) == read_as_external_reader(table) == {"a": 2}
    (superseded_path,) = table.superseded()
    assert collect_sorted(spark.read.parquet(superseded_path)) == [("a", 1)]


@pytest.mark.parametrize("write", [Table.replace, Table.merge, Table.append])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(rows(spark, a=1))
    paths_before = set(Path(table.path).parent.rglob("*"))
    with pytest.raises(Exception, match="power cut"):
        write(
            table,
            table.read().withColumn("value", raise_error("power cut").cast("int")),
        )
    assert content(table) == {"a": 1}
    assert set(Path(table.path).parent.rglob("*")) == paths_before


def test_uncommitted_write_is_ignored(spark, table):
    table.replace(rows(spark, a=1))
    rows(spark, a=2).write.parquet(
        f"{Path(table.path).parent}/_yet there.work/pending/killed"
    )
    table.merge(rows(spark, b=3))
    assert content(table) == read_as_external_reader(table) == {"a": 1, "b": 3}


def record_renames(patch, stop_at: int | None = None) -> list[str]:
    """Record each rename target, and interrupt the job just before the rename at index `stop_at`."""
    targets, original_move = [], files.move

    def recording_move(spark, source, target):
        if files.exists(spark, source):
            if len(targets) == stop_at:
                raise KeyboardInterrupt
            targets.append(target)
        original_move(spark, source, target)

    patch.setattr(files, "move", recording_move)
    return targets


@pytest.mark.parametrize("write", [Table.replace, Table.merge])
def test_write_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, write):
    old = {"a": 1, "b": 1}
    new = {"a": 2, "c": 2}
    snapshots = []
    for step in count():
        table = Table(spark, f"{tmp_path}/{step}/table", ("key",))
        table.replace(rows(spark, **old).repartitionByRange(2, "key"))
        try:
            with pytest.MonkeyPatch.context() as patch:
                record_renames(patch, stop_at=step)
                write(table, rows(spark, **new, b=None))
            break
        except KeyboardInterrupt:
            paths_before = set(tmp_path.rglob("*"))
        snapshots.append(content(table))
        assert (
            not Path(table.path).exists()
            or read_as_external_reader(table) == snapshots[-1]
        )
        assert set(tmp_path.rglob("*")) == paths_before
        table.merge(rows(spark, z=3))
        assert read_as_external_reader(table) == {**snapshots[-1], "z": 3}
    assert (
        snapshots == [old] * snapshots.count(old) + [new] * snapshots.count(new)
        and snapshots[-1] == new
    )


def test_interrupted_append_recovers_without_duplicates(spark, table, monkeypatch):
    table.replace(rows(spark, a=1))
    batch = rows(spark, b=2, c=2).drop(DELETED_COLUMN).repartitionByRange(2, "key")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        record_renames(patch, stop_at=4)
        table.append(batch, ("stream", 0))
    assert len(read_as_external_reader(table)) == 2
    for _ in range(2):
        table.append(batch, ("stream", 0))
        assert read_as_external_reader(table) == {"a": 1, "b": 2, "c": 2}
        table.compact()


def test_rename_count_is_independent_of_file_count(spark, table, monkeypatch):
    table.replace(rows(spark, a=1))
    renames = record_renames(monkeypatch)
    cumulative_counts = []
    for file_count in (2, 40):
        df = spark.range(0, 400, 1, file_count).selectExpr("string(id) key", "1 value")
        for write in (
            table.replace,
            lambda part: table.replace_in_parts([part], str(file_count)),
        ):
            write(df)
        table.merge(rows(spark, **{"7": 2}))
        assert len(list_data_files(table)) == file_count
        cumulative_counts.append(len(renames))
    assert cumulative_counts[1] == 2 * cumulative_counts[0]


def test_replace_in_parts_discards_uncommitted_files(spark, table):
    parts = [rows(spark, a=1), rows(spark, b=2)]
    with pytest.raises(Exception, match="power cut"):
        table.replace_in_parts(
            [parts[0], parts[1].filter("raise_error('power cut')")], "build"
        )
    staging_dir = f"{Path(table.path).parent}/_yet there.work/pending/build"
    parts[1].drop(DELETED_COLUMN).write.parquet(staging_dir, "append")
    table.replace_in_parts(parts, "build")
    assert read_as_external_reader(table) == {"a": 1, "b": 2}


def test_latest_merge_wins_and_is_immediately_visible_to_all_readers(spark, table):
    others = {f"other{n}": 0 for n in range(1000)}
    table.replace(rows(spark, a=1, b=1, c=1, **others))
    table.merge(rows(spark, a=2, b=None))
    table.merge(rows(spark, a=None, d=3))
    assert (
        content(table) == read_as_external_reader(table) == {"c": 1, "d": 3, **others}
    )
    table.merge(rows(spark, a=4))
    table.merge(rows(spark, d=5))
    for _ in range(2):
        assert (
            content(table)
            == read_as_external_reader(table)
            == {"a": 4, "c": 1, "d": 5, **others}
        )
        assert collect_sorted(table.read(with_deleted=True).filter(DELETED_COLUMN)) == [
            ("b", None, True)
        ]
        table.compact()
    table.merge(rows(spark, **dict.fromkeys(content(table))))
    assert read_as_external_reader(table) == {}


def test_change_feed_is_available_until_table_is_replaced(spark, table):
    table.replace(rows(spark, a=1, b=1))
    first_version = table.version()
    table.merge(rows(spark, a=2, b=None))
    second_version = table.version()
    table.append(rows(spark, c=3).drop(DELETED_COLUMN))
    merge_changes = [("a", 1, -1), ("a", 2, 1), ("b", None, 0), ("b", 1, -1)]
    assert collect_sorted(
        table.changes_since(first_version), "key", "value", SIGN_COLUMN
    ) == [*merge_changes, ("c", 3, 1)]
    assert collect_sorted(table.changes_since(second_version)) == [("c", 3, 1)]
    assert table.changes_since(table.version()).isEmpty()
    Table(spark, table.path, table.key).merge(rows(spark, a=3))
    assert table.changes_since(second_version) is None
    last_version = table.version()
    table.compact()
    assert table.changes_since(last_version) is table.changes_since(None) is None


@pytest.fixture
def large(spark, tmp_path) -> Table:
    """Create a table of 64,000 rows in 20 files with 32 row groups each."""
    table = Table(
        spark,
        f"{tmp_path}/large",
        ("key",),
        ParquetLayout(("key",), ("key",), group_rows=100),
    )
    df = spark.range(64_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    table.replace(table.arrange(df, 64_000))
    return table


def make_scattered_rows(spark, num_rows: int):
    """Build rows with scattered keys. All keys except the first exist in the `large` table."""
    return spark.range(-1, 97 * num_rows - 1, 97).selectExpr(
        "md5(string(id)) AS key", "0 AS value"
    )


@pytest.mark.parametrize(("keys", "most_rows"), [(10, 150), (150, 2500), (210, 21_000)])
def test_key_lookup_reads_only_matching_pages_or_row_groups(
    spark, large, keys, most_rows
):
    with rows_read(spark) as read_counts:
        match_count = (
            Keys.of(make_scattered_rows(spark, keys).select("key"))
            .select(large.read())
            .count()
        )
    assert match_count == keys - 1 and keys <= read_counts["large"] <= most_rows


def test_bloom_filters_skip_row_groups_when_keys_are_unsorted(spark, large):
    large.replace(large.read().repartition(4).sortWithinPartitions("value"))
    with rows_read(spark) as read_counts:
        assert large.unknown(make_scattered_rows(spark, 10)).count() == 1
    assert read_counts["large"] <= 10 * 100


def test_small_merge_reads_and_rewrites_only_affected_files(spark, large):
    files_before = list_data_files(large)
    with rows_read(spark) as read_counts:
        large.merge(make_scattered_rows(spark, 4))
    assert len(files_before) == 20 and len(files_before - list_data_files(large)) <= 3
    assert read_counts["large"] < 64_000 / 4 and large.read().count() == 64_001


@pytest.mark.parametrize("limit", ["0", "100"])
def test_edge_case_keys_match_with_pushdown_or_join(spark, table, configure, limit):
    configure({PUSHED_KEYS_SETTING: limit})
    edge_case_keys = [
        "",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "two\nlines",
        "😀",
        "！",
        "%_",
        "é",
    ]
    table.replace(rows(spark, **dict.fromkeys([*edge_case_keys, "other"], 1)))
    keys = Keys.of(
        make_df(
            spark,
            "key string",
            [(key,) for key in [*edge_case_keys, None, *edge_case_keys]],
        )
    )
    assert collect_sorted(keys.select(table.read()), "key") == [
        (key,) for key in sorted(edge_case_keys)
    ]
    assert collect_sorted(keys.exclude(table.read())) == [("other", 1)]
    assert Keys.of(keys.rows.limit(0)).select(table.read()).isEmpty()


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("made up, and not a table")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(rows(spark, a=1))


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    table.append(rows(spark, a=1).drop(DELETED_COLUMN))
    untouched_files = set(Path(table.path).glob("*.parquet"))
    table.append(rows(spark, b=1, c=1).drop(DELETED_COLUMN))
    table.merge(rows(spark, b=2))
    assert untouched_files < set(Path(table.path).glob("*.parquet"))
    table.merge(rows(spark, c=3).withColumn("note", lit("new")))
    expected = [("a", 1, None), ("b", 2, None), ("c", 3, "new")]
    assert collect_sorted(spark.read.parquet(table.path)) == expected


def test_many_appends_write_each_row_once_and_are_read_without_shuffle(spark, table):
    table = Table(spark, table.path, table.key)
    for batch_id in [*range(50), 49]:
        batch_df = spark.range(10 * batch_id, 10 * batch_id + 10, 1, 1)
        table.append(
            batch_df.selectExpr("string(id) AS key"), batch=("stream", batch_id)
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )
    assert rows_written == table.read().count() == 500
    assert "Exchange" not in physical_plan(table.read())


def test_external_files_are_readable_but_never_overwritten(spark, table):
    rows(spark, a=1, b=1).select("value", "key").write.partitionBy("key").parquet(
        table.path
    )
    for write in (table.replace, table.merge):
        with pytest.raises(FileExistsError):
            write(rows(spark, b=2))
    parts, _ = table.read_in_parts(part_bytes=1)
    assert [collect_sorted(part) for part in parts] == [[(1, "a")], [(1, "b")]]


def test_fingerprint_detects_external_file_changes(spark, table):
    rows(spark, a=1).write.parquet(table.path)
    _, fingerprint = table.read_in_parts(part_bytes=1)
    assert table.read_in_parts(part_bytes=1)[1] == fingerprint
    rows(spark, b=2).write.mode("append").parquet(table.path)
    assert table.read_in_parts(part_bytes=1)[1] != fingerprint


def test_merge_requires_key(spark, tmp_path):
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path)).merge(rows(spark, a=1))


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    invalid_df = (
        make_df(spark, "reviews", []).drop("text").withColumn("stars", lit("five"))
    )
    with pytest.raises(
        SchemaError, match="stars is string, not double; column text is missing"
    ):
        conform_to_schema(invalid_df, REVIEWS, "reviews")


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("stars"), "column stars is missing"),
        (lambda df: df.drop("text", "date"), "date is missing; column text is missing"),
        (lambda df: df.withColumn("stars", lit("five")), "different types"),
    ],
)
def test_read_layer_validates_schema_of_every_file(spark, tmp_path, change, complaint):
    valid_df = make_df(spark, "reviews", [{"review_id": "r", "text": "\U0010ffff"}])
    for name in ("a", "c"):
        pq.write_table(valid_df.toArrow(), tmp_path / f"{name}.parquet")
    assert read_layer(spark, str(tmp_path), REVIEWS).count() == 2
    pq.write_table(change(valid_df).toArrow(), tmp_path / "b.parquet")
    with pytest.raises(SchemaError, match=complaint):
        read_layer(spark, str(tmp_path), REVIEWS)


def test_layer_without_data_files_is_empty(spark, tmp_path):
    (tmp_path / "README.txt").write_text("nothing was delivered today")
    assert read_layer(spark, str(tmp_path), REVIEWS).isEmpty()


def test_conform_to_schema_casts_compatible_columns_and_drops_extras(spark):
    raw_df = make_df(spark, "reviews", []).withColumns(
        {"stars": lit(4), "votes": lit(1)}
    )
    assert (
        conform_to_schema(raw_df, REVIEWS, "reviews").dtypes
        == make_df(spark, "reviews", []).dtypes
    )


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "test")


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
