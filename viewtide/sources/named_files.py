"""Read and write whole text files with caller-defined names from Spark tasks.

Spark's writers generate their own file names, and its readers hold the full file listing on the
driver, which does not scale to billions of small files. Instead, tasks access the files through
Arrow file systems (mounted disks, S3, GCS, HDFS and others), and a Parquet index stored alongside
them holds the listing. For storage that only Hadoop supports, a *packed* store inlines the bodies in the index.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache, cached_property
from urllib.parse import quote, unquote

import pyarrow
import pyarrow.compute
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    desc,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha2,
    struct,
    substring,
    when,
)

from viewtide.functions.names import escape_file_name
from viewtide.operators.joins import splittable_join
from viewtide.operators.ranking import first_per_group
from viewtide.sources import storage
from viewtide.sources.tables import empty_table

FILES_PER_TASK = 4_000
FILES_PER_ARROW_BATCH = 32
MAX_NAME_BYTES = 255

_FILE_KEY = ("folder", "file_name")
_INDEX_SCHEMA = "folder string, file_name string, source string, body string, start long, length long, written_at timestamp"
_PARTITION_PREFIX = "folder="


class NamedFileStore:
    """An indexed store of named files in the folders directly under ``root``.

    Storage that Arrow cannot access raises an error unless ``packed`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, packed: bool = False):
        self.spark = spark
        self.root = root
        self.packed = packed
        self._index = f"{root}/_index"

    def folders(self) -> list[str]:
        """List the names of the non-empty folders."""
        return list(self._partitions())

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read each file as ``folder, file_name, source, body``, optionally limited to ``folders``.

        A file is only opened if the query uses its body and its name passes the query's filters.
        """
        entries = self._entries(folders)
        files = first_per_group(
            entries.repartition(self._tasks(entries), *_FILE_KEY),
            _FILE_KEY,
            [desc("written_at")],
        )
        return files.select(
            *_FILE_KEY, "source", self._body(lit(0), lit(None).cast("long"))
        )

    def read_pieces(self) -> DataFrame:
        """Read the files in their original chunks, as ``folder, file_name, start, is_last, body``.

        Any task can read a chunk by its byte range, so large files never have to be loaded in full.
        """
        entries = self._entries(None).withColumn("end", col("start") + col("length"))
        latest_writes = entries.groupBy(*_FILE_KEY).agg(
            F.max(struct("written_at", col("end").alias("size"))).alias("last")
        )
        chunks = splittable_join(
            entries,
            latest_writes.select(*_FILE_KEY, "last.*"),
            [*_FILE_KEY, "written_at"],
        )
        is_last = (col("end") == col("size")).alias("is_last")
        body = self._body(col("start"), col("length"))
        return chunks.repartition(self._tasks(entries), *_FILE_KEY, "start").select(
            *_FILE_KEY, "start", is_last, body
        )

    def write(self, files: DataFrame, order: str | None = None) -> None:
        """Write each row's ``body`` unchanged to ``folder/file_name``. A null body produces an empty file.

        An optional ``source`` column is stored in the index. If ``order`` is given, rows with the same
        path are treated as chunks of one file and streamed to it sorted by that column.
        """
        if order and self.packed:
            raise ValueError("a packed store cannot stream pieces to a file")
        files = files.fillna("", ["body"])
        if order:
            files = (
                files.repartition(*_FILE_KEY)
                .sortWithinPartitions(*_FILE_KEY, order)
                .drop(order)
            )
        if not self.packed:
            entry_schema = (
                files.drop("body")
                .schema.toNullable()
                .add("start", "long")
                .add("length", "long")
            )
            files = files.withColumn("path", _relative_path()).mapInArrow(
                _make_file_writer(self._arrow_uri), entry_schema
            )
        entries = files.withColumn("written_at", current_timestamp()).hint(
            "rebalance", "folder"
        )
        entries.write.mode("append").partitionBy("folder").parquet(self._index)

    def _entries(self, folders: Collection[str] | None) -> DataFrame:
        paths = [
            path
            for folder, path in self._partitions().items()
            if folders is None or folder in folders
        ]
        reader = self.spark.read.schema(_INDEX_SCHEMA).option("basePath", self._index)
        return (
            reader.parquet(*paths) if paths else empty_table(self.spark, _INDEX_SCHEMA)
        )

    def _tasks(self, entries: DataFrame) -> int:
        """Derive the task count from the entry count. Spark would use the index size, which does not reflect file I/O."""
        return max(
            self.spark.sparkContext.defaultParallelism,
            entries.count() // FILES_PER_TASK,
        )

    def _body(self, start: Column, length: Column) -> Column:
        if self.packed:
            file_content = raise_error(
                f"{self.root} holds named files, which a packed store does not open"
            )
        else:
            file_content = _make_file_reader(self._arrow_uri)(
                when(isnull("body"), _relative_path()), start, length
            )
        return coalesce("body", file_content.cast("string")).alias("body")

    def _partitions(self) -> dict[str, str]:
        return {
            unquote(name.removeprefix(_PARTITION_PREFIX)): f"{self._index}/{name}"
            for name in storage.list_folder(self.spark, self._index)
            if name.startswith(_PARTITION_PREFIX)
        }

    @cached_property
    def _arrow_uri(self) -> str:
        """The Arrow URI for ``root``, validated on the driver to fail fast with a clearer error than a task would give."""
        uri = quote(
            re.sub(r"\As3[an]:", "s3:", storage.qualify_path(self.spark, self.root)),
            safe=":/@",
        )
        pyarrow.fs.FileSystem.from_uri(uri)
        return uri


def _relative_path() -> Column:
    """A name too long for a disk is stored as its start and a digest. The index has it in full."""

    def shorten_name(name: Column) -> Column:
        shortened = concat_ws("~", substring(name, 1, 40), sha2(name, 256))
        return when(octet_length(name) > MAX_NAME_BYTES, shortened).otherwise(name)

    return concat_ws(
        "/", *(shorten_name(escape_file_name(column)) for column in _FILE_KEY)
    )


# The writer and reader below are closures so that executors can run them without this package installed.


def _make_file_writer(
    uri: str,
) -> Callable[[Iterator[pyarrow.RecordBatch]], Iterator[pyarrow.RecordBatch]]:
    """Build a function that writes consecutive rows with the same ``path`` to one file and yields their byte ranges.

    Each file is renamed to its final path only once complete, so task failures and retries are safe.
    """

    def write_files(batches):
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
        ensure_folder = cache(filesystem.create_dir)

        @contextmanager
        def open_atomic(path):
            folder = posixpath.dirname(path)
            ensure_folder(folder)
            temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, compression=None
            ) as output_stream:
                yield output_stream
            filesystem.move(temp_path, path)

        with ExitStack() as stack:
            stream = current_path = None
            for batch in batches:
                offsets = []
                for path, chunk in zip(batch["path"].to_pylist(), batch["body"]):
                    if path != current_path:
                        stack.close()
                        stream, current_path = (
                            stack.enter_context(open_atomic(f"{root}/{path}")),
                            path,
                        )
                    offsets.append(stream.tell())
                    stream.write(chunk.as_buffer())
                entries = batch.drop_columns(["path", "body"]).append_column(
                    "start", pyarrow.array(offsets, "int64")
                )
                yield entries.append_column(
                    "length", pyarrow.compute.binary_length(batch["body"]).cast("int64")
                )

    return write_files


def _make_file_reader(uri: str) -> Callable[[Column, Column, Column], Column]:
    """Build a UDF that reads bytes by relative path, offset and length (null reads to EOF). A null path returns null."""

    def read_files(
        batches: Iterator[tuple[pyarrow.Array, pyarrow.Array, pyarrow.Array]],
    ) -> Iterator[pyarrow.Array]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)

        def read_range(path, start, length):
            with filesystem.open_input_file(f"{root}/{path}") as file:
                file.seek(start)
                return file.read(length)

        for columns in batches:
            for row_offset in range(0, len(columns[0]), FILES_PER_ARROW_BATCH):
                read_requests = zip(
                    *(
                        column.slice(row_offset, FILES_PER_ARROW_BATCH).to_pylist()
                        for column in columns
                    )
                )
                yield pyarrow.array(
                    [
                        path and read_range(path, *byte_range)
                        for path, *byte_range in read_requests
                    ],
                    pyarrow.binary(),
                )

    return arrow_udf(read_files, "binary")
