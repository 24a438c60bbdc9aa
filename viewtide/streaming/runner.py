"""Helpers for reading file streams and writing them to a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtide.schemas import KINDS, INPUT_SCHEMAS
from viewtide.sources import storage
from viewtide.sources.landing import (
    BINARY_FILE_SCHEMA,
    to_landing_rows,
    is_parquet_table,
)
from viewtide.sources.tables import table_path

FILES_PER_BATCH = 10_000
# The driver tracks every file within maxFileAge of the newest file and ignores older ones.
# Spark's default of one week would drop late-arriving files.
UNLIMITED_FILE_AGE = "36500d"


def _file_stream(
    spark: SparkSession,
    path_glob: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
    max_file_age: str,
) -> DataFrame:
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": max_file_age,
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path_glob)
    )


def _stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    storage.require_exists(spark, path)
    # The braces turn the path into a glob, which, unlike a plain path, can also refer to a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return _file_stream(
        spark,
        f"{parent}{separator}{{{name}}}",
        "parquet",
        schema,
        files_per_batch,
        max_file_age,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table's Parquet files as a stream, including files added later."""
    return _stream_parquet(
        spark, table_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )


def stream_landing(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read existing and newly arriving landing files. This is the streaming equivalent of ``read_landing``.

    Each file is read once, so it must be fully written before it gets its final name. Set ``max_file_age``
    (e.g. ``"30d"``) to bound the list of seen files, provided no file arrives with an older modification time.
    """
    if is_parquet_table(path):
        return _stream_parquet(
            spark, path, INPUT_SCHEMAS["landing_files"], files_per_batch, max_file_age
        )
    storage.require_exists(spark, path)
    path_glob = f"{path}/{{{','.join(KINDS)}}}"
    return to_landing_rows(
        _file_stream(
            spark,
            path_glob,
            "binaryFile",
            BINARY_FILE_SCHEMA,
            files_per_batch,
            max_file_age,
        )
    )


def start(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, resuming from ``checkpoint_path``.

    The query stops after processing all available data, or keeps polling if ``every`` is a trigger interval
    such as ``"1 minute"``. After a restart, the last batch may be replayed with the same batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
