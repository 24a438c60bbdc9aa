"""Builders for small test inputs. All generated IDs, texts and files are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.schemas import INPUT_SCHEMAS

INJECTED_FAILURE_MESSAGE = "planted failure"


def day(day_number: int) -> date:
    """Return the given day of January 2025. Out-of-range values roll over into earlier or later months."""
    return date(2025, 1, 1) + timedelta(days=day_number - 1)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pyarrow.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Missing fields are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_part(folder: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    """Append a Parquet part file to the input table ``name`` in ``folder``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(folder: Path, **rows_by_table: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder``. Tables with no rows supplied are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pyarrow.parquet.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_landing_files(root: Path, rows: Iterable[dict]) -> str:
    """Write each landing row as a file in its folder under ``root``."""
    for row in rows:
        (root / row["folder"]).mkdir(parents=True, exist_ok=True)
        (root / row["folder"] / row["file_name"]).write_bytes(
            (row["body"] or "").encode()
        )
    return str(root)


def make_api_response(items: Iterable, **header) -> str:
    return json.dumps(
        {"kind": "api#list", "etag": "header", **header, "items": list(items)}, indent=4
    )


def capture_row(
    kind: str,
    on: int,
    items: Iterable = (),
    phrase: str = "made-up",
    time: str = "060000",
    **columns,
) -> dict:
    """Build a landing row for a valid capture on day ``on``. ``columns`` overrides the defaults."""
    landed_at = utc(2025, 1, 1, 12) + timedelta(days=on - 1)
    name = f"{kind}-{phrase}-{day(on)}-{time}.json"
    return {
        "file_name": name,
        "folder": kind,
        "landed_at": landed_at,
        "body": make_api_response(items),
        **columns,
    }


def search_item(channel_id: str | None, title: str | None = "Title", **snippet) -> dict:
    return {
        "etag": "hit",
        "snippet": {"channelId": channel_id, "channelTitle": title, **snippet},
    }


def channel_item(channel_id: str | None, views, **statistics) -> dict:
    return {
        "etag": "reading",
        "id": channel_id,
        "statistics": {"viewCount": views, **statistics},
    }


def video_item(
    video_id: str | None, channel_id: str | None, views="1", **snippet
) -> dict:
    snippet = {
        "channelId": channel_id,
        "title": "Video",
        "publishedAt": "2024-12-31T23:00:00Z",
        **snippet,
    }
    return {
        "etag": "video",
        "id": video_id,
        "snippet": snippet,
        "statistics": {"viewCount": views},
    }


def channel_row(channel_id: str, on: int, **columns) -> dict:
    """Build a row for the search or channel history table."""
    return {"channel_id": channel_id, "date_read": day(on), **columns}


def video_row(video_id: str, channel_id: str, on: int, **columns) -> dict:
    return channel_row(channel_id, on, video_id=video_id, **columns)


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that fails a Spark task when the string column ``column`` is evaluated."""
    failure_expr = when(
        spark_partition_id() >= 0, raise_error(INJECTED_FAILURE_MESSAGE)
    )
    return df.repartition(2).withColumn(column, failure_expr.otherwise(col(column)))


@contextmanager
def failing_call(
    monkeypatch, owner: object, name: str, after: int = 0, error: type = OSError
) -> Iterator[None]:
    """Patch ``owner.name`` to fail once after ``after`` calls, and assert that the block raises ``error``."""
    original = getattr(owner, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) == after:
            raise error(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        error, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, wrapper)
        yield


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark session ``settings``, restoring the previous values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
