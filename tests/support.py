"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "INTEGER[]": "array<int>", "VARCHAR": "string"}


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        rows_match = actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(
            list(zip(*df.toArrow().to_pydict().values(), strict=True)),
            result.fetchall(),
        )


def reference_macro_f1(pairs: Iterable[tuple[str, str | None]]) -> float:
    """Compute macro F1 for (true author, predicted author) pairs directly from its definition."""
    pairs = list(pairs)
    true_counts = Counter(true for true, _ in pairs)
    predicted_counts = Counter(predicted for _, predicted in pairs)
    true_positives = Counter(true for true, predicted in pairs if true == predicted)
    return sum(
        2 * true_positives[author] / (n + predicted_counts[author])
        for author, n in true_counts.items()
    ) / len(true_counts)


def count_parquet_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including files no longer in use."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def inject_failure_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    when: Callable[..., bool],
) -> None:
    """Patch a function to raise ``Stopped`` instead of running on the first call whose arguments satisfy ``when``."""
    original = getattr(target, name)

    def fail_once(*args: object, **kwargs: object) -> object:
        if when(*args):
            monkeypatch.setattr(target, name, original)
            raise Stopped("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, fail_once)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding error cannot reorder rows that have a key."""
    exact_key = [
        (v is None, v if isinstance(v, int) else 0, str(v))
        for v in row
        if not isinstance(v, float)
    ]
    return exact_key, [round(v, 8) for v in row if isinstance(v, float)]
