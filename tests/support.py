"""Test helpers for comparing DataFrames and temporarily overriding Spark configuration."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from lendspark.plans.sql import load_statement
from lendspark.session import BROADCAST_BYTES, INLINE_CODES, TASK_ROWS
from lendspark.sources.tables import SCHEMAS

AS_IF_HUGE = {TASK_ROWS: "40", BROADCAST_BYTES: "0", INLINE_CODES: "8"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tol: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use the relative tolerance `tol`."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tol) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the job's SQL statement run in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
                )
        expected = connection.sql(load_statement(job))
        assert result_df.columns == list(expected.columns)
        assert_same_rows(result_df, expected.fetchall())


def group_rows(
    df: DataFrame, key_col: str, order_col: str | None = None
) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[key_col]].append(row)
    return {
        key: sorted(rows, key=itemgetter(order_col)) if order_col else rows
        for key, rows in groups.items()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(a: object, b: object, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol / 100) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
