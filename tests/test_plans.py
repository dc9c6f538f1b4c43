"""Compare every plan with its reference SQL on sample data, edge-case data and an empty directory."""

import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    NO_FAST_PATH_CONF,
    before_actions,
    connect_duckdb,
    diff_results,
    physical_plan,
)
from townvoice import plans


def _discover_plans() -> tuple[dict, dict]:
    """Return all plans by name, and the reference SQL for those with a matching `*_sql` constant."""
    modules = {
        module_info.name: import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    }
    functions, statements = {}, {}
    for module_name, module in modules.items():
        constants = vars(modules.get(f"{module_name}_sql", plans))
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_plan = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if is_plan and function.__module__ == module.__name__:
                functions[name] = function
                if sql := constants.get(name.upper()) or constants.get(
                    f"{name.upper()}_EVIDENCE"
                ):
                    statements[name] = sql
    return functions, statements


PLANS, SQL = _discover_plans()
CASES = [
    *[("sample_dir", name) for name in SQL],
    *[("odd_dir", name) for name in SQL],
    *[("empty_dir", name) for name in PLANS],
]


def _require_sound_plan(rows: DataFrame) -> None:
    plan = physical_plan(rows)
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan


@pytest.fixture(scope="module")
def checked_actions(spark) -> Iterator[None]:
    """Check the physical plan of every action, including intermediate steps before a write."""
    with before_actions(spark, _require_sound_plan):
        yield


def _run(spark, name: str, data_dir: str) -> tuple[pa.Table, pa.Table | None]:
    actual = PLANS[name](spark, data_dir).toArrow()
    return actual, (
        connect_duckdb(data_dir).sql(SQL[name]).to_arrow_table()
        if name in SQL
        else None
    )


@pytest.fixture(scope="module")
def runs(spark, request, checked_actions) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    no_fast_path_session = spark.newSession()
    for setting in NO_FAST_PATH_CONF.items():
        no_fast_path_session.conf.set(*setting)
    pool, futures = ThreadPoolExecutor(4), {}
    for item in items:
        folder = item.callspec.params["folder"]
        name = item.callspec.params["name"]
        session = no_fast_path_session if folder == "odd_dir" else spark
        futures[folder, name] = pool.submit(
            _run, session, name, request.getfixturevalue(folder)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_plan_matches_reference_sql(runs, folder, name):
    actual, expected = runs.pop((folder, name)).result()
    assert actual.num_rows > 0 or folder == "empty_dir"
    if "old_answer" in actual.column_names:
        assert all(
            r["regenerated"] or r["answer"] == r["old_answer"]
            for r in actual.to_pylist()
        )
    for answer_column in {"answer", "old_answer"}.intersection(actual.column_names):
        assert all(
            text and text == text.strip() for text in actual[answer_column].to_pylist()
        )
        actual = actual.drop_columns(answer_column)
    if expected is not None:
        assert diff_results(actual, expected) == ""
