"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, SparkSession

from viewtide.schemas import INPUT_SCHEMAS
from viewtide.sources.tables import table_path


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable) -> list[tuple]:
    """Normalize and sort rows, comparing floats last so that rounding errors do not affect the order."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([float if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(map(_normalize_value, rows), key=sort_key)


def collect_sorted_rows(
    result: DataFrame | pyarrow.Table, *columns: str
) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting lists to tuples and timestamps to UTC."""
    if columns:
        result = result.select(list(columns))
    return _sort_rows(
        (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(result: DataFrame | pyarrow.Table, expected: Iterable) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{actual[len(expected):][:3]} extra, {expected[len(actual):][:3]} missing"


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_file_mtimes(directory: Path | str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time in nanoseconds of every matching file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))
