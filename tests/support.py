"""Shared test helpers."""

import json
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from townvoice.models.encoders import Encoder, word_encoder
from townvoice.operators.scans import BROADCAST_QUESTIONS_SETTING
from townvoice.schemas import TABLES
from townvoice.sources.layouts import PUSHED_KEYS_SETTING

cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Forces small tables through the large-table code paths and sets a non-UTC session time zone.
NO_FAST_PATH_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_QUESTIONS_SETTING: "2",
    PUSHED_KEYS_SETTING: "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given Spark schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. `schema` may be an input table name or DDL string."""
    if isinstance(schema, str):
        schema = TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def before_actions(
    spark: SparkSession, look: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call `look` with each DataFrame before it is materialized or written."""

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            look(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "persist", "toArrow"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        patch.setattr(DataFrameWriter, "parquet", wrap_action(DataFrameWriter.parquet))
        yield


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Counter]:
    """Track the maximum rows read by any one Parquet scan, keyed by ``table`` and ``table.column``.

    Rows are counted after file, row group and page pruning, but before Spark applies its filters.
    """
    max_rows = Counter()

    def record_scan_metrics(df: DataFrame) -> None:
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        for scan in map(leaves.apply, range(leaves.size())):
            if scan.nodeName().startswith("Scan parquet"):
                (
                    scan.executeColumnar()
                    if scan.supportsColumnar()
                    else scan.execute()
                ).count()
                row_count = scan.metrics().apply("numOutputRows").value()
                table = (
                    scan.relation().location().rootPaths().mkString().rpartition("/")[2]
                )
                for name in (
                    table,
                    *(f"{table}.{c}" for c in scan.requiredSchema().fieldNames()),
                ):
                    max_rows[name] = max(max_rows[name], row_count)

    with before_actions(spark, record_scan_metrics):
        yield max_rows


def list_data_files(table) -> set[str]:
    """Return the names of a stored table's Parquet data files."""
    return {file.name for file in Path(table.path).glob("*.parquet")}


def column_to_matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    """Convert a vector column to a float64 matrix."""
    return np.array(table[column].to_pylist(), dtype=np.float64)


class CallLog:
    """File-backed log that lets tests inspect the inputs of calls made inside Spark tasks."""

    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def add(self, entries: Iterable[str]) -> None:
        with self.path.open("a") as file:
            file.write("".join(f"{json.dumps(entry)}\n" for entry in entries))

    def take(self) -> list[str]:
        """Return the logged entries in sorted order and clear the log."""
        entries = sorted(map(json.loads, self.path.read_text().splitlines()))
        self.path.write_text("")
        return entries


def recording_encoder(call_log: CallLog, fail_on: str | None = None) -> Encoder:
    """Return a word encoder that logs its inputs and raises if any text contains `fail_on`."""
    base_encoder = word_encoder()

    def encode(texts: list[str]) -> np.ndarray:
        if fail_on and any(fail_on in text for text in texts):
            raise RuntimeError("the encoder broke down")
        call_log.add(texts)
        return base_encoder.load()(texts)

    return replace(base_encoder, load=lambda: encode)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first schema or row mismatch, ignoring row order; return "" if there is none."""
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns are {schemas[0]}, not {schemas[1]}"
    for found, wanted in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        if not all(map(_values_match, found, wanted)):
            cells = zip(actual.column_names, found, wanted, strict=True)
            return f"row {found[:3]}: {[cell for cell in cells if not _values_match(*cell[1:])]}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows, not {expected.num_rows}"
    return ""


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 7) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _values_match(found, wanted) -> bool:
    if found == wanted or found is None or wanted is None:
        return found == wanted
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, datetime):
        return found == wanted.replace(tzinfo=UTC)
    if isinstance(found, list) and found and isinstance(found[0], float):
        return len(found) == len(wanted) and np.allclose(
            found, wanted, rtol=2e-7, atol=0
        )
    return False
