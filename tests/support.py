"""Shared test helpers for comparing results and computing brute-force reference metrics."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

INF, NAN = math.inf, math.nan


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], rel=1e-9
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats within a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        differences = list(_find_differences(actual_row, expected_row, rel))
        assert not differences, f"{differences[:5]}: {actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    expected = connection.sql(sql).to_arrow_table()
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    has_single_precision = "float" in actual_df.schema.simpleString()
    assert_rows_equal(
        actual_df, collect_rows(expected), rel=2e-7 if has_single_precision else 1e-9
    )


@contextmanager
def started_together(
    actions: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run independent jobs concurrently in a thread pool. On small tables, a single job leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, param_name: str) -> list:
    """Return the values of ``param_name`` across the requesting module's tests that are selected to run."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    return [
        item.callspec.params[param_name]
        for item in module_tests
        if param_name in item.fixturenames
    ]


def pairwise_auc(labels: Iterable, scores: Iterable[float]) -> float:
    labels = np.array(list(labels)) == 1
    scores = np.array(list(scores))
    score_diffs = scores[labels][:, None] - scores[~labels]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with integer and string fields first, so floating-point error cannot misalign rows."""

    def format_value(value) -> str:
        if isinstance(value, list):
            return str([format_value(element) for element in value])
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    exact_fields = [repr(value) for value in row if isinstance(value, (int, str))]
    return exact_fields, [format_value(value) for value in row]


def _find_differences(
    actual, expected, rel: float, index_path: tuple = ()
) -> Iterator[tuple]:
    """Yield ``(index_path, actual, expected)`` for each mismatch between two nested values."""
    if all(isinstance(value, (list, tuple)) for value in (actual, expected)) and len(
        actual
    ) == len(expected):
        for index, pair in enumerate(zip(actual, expected)):
            yield from _find_differences(*pair, rel, (*index_path, index))
    elif isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        if not (
            both_nan
            or math.isclose(actual, expected, rel_tol=rel, abs_tol=min(rel, 1e-9))
        ):
            yield index_path, actual, expected
    elif actual != expected:
        yield index_path, actual, expected
