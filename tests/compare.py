"""Compare DataFrames with expected rows and DuckDB query results."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from clicksieve.expected import with_cleansed_rows
from clicksieve.sources.inputs import SCHEMAS

_DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, converting timestamps to naive UTC and arrays to tuples."""
    return list(
        zip(
            *(
                map(_normalise_value, column.to_pylist())
                for column in df.toArrow().columns
            )
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` equals `expected` as a multiset of rows, allowing for float rounding."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(tuple(map(_normalise_value, row)) for row in expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra: {extra[:5]}, lacking: {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_one_row_per_key(
    df: DataFrame, keys: Sequence[str], candidates: list[tuple]
) -> None:
    """Assert that `df` contains exactly one candidate row for each key in `candidates`."""
    get_key = itemgetter(*map(df.columns.index, keys))
    rows = collect_rows(df)
    assert candidates and not set(rows) - set(candidates)
    assert Counter(map(get_key, rows)) == dict.fromkeys(map(get_key, candidates), 1)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query over the tables in `data_dir` and their cleansed views."""
    return connect_duckdb(data_dir).sql(with_cleansed_rows(query)).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    result = connect_duckdb(data_dir).sql(query)
    types = [_DUCKDB_TYPES.get(str(t).lower(), str(t).lower()) for t in result.types]
    assert df.dtypes == list(zip(result.columns, types))
    assert_rows(df, result.fetchall())


def _normalise_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
