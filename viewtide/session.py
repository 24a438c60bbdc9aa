"""Helpers for Spark session setup, shared scratch storage, and concurrent job execution."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from viewtide.sources import storage

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A landing row holds an entire file of up to 1 MB, so keep reader batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Captures are small files. The default open cost would limit each task to 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of each expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("viewtide").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` applied, so that the overrides do not affect concurrent jobs."""
    session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="viewtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but use Parquet for smaller files, column pruning and accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound across repeated self-joins.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize_parquet``, but clean up on exit and use small row groups suited to rows holding entire files."""
    spark = rows.sparkSession
    path = storage.qualify_path(spark, new_scratch_path(spark, label))
    storage.register_owned_folders(path)
    try:
        options = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 4}
        rows.write.options(**options).parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        storage.discard(spark, path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        storage.create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(job: Callable[[T], R], arguments: Iterable[T]) -> list[R]:
    """Run ``job`` concurrently for each argument, wait for all to finish, and raise the first failure, if any."""
    arguments = list(arguments)
    with ThreadPoolExecutor(max(len(arguments), 1)) as pool:
        wrap_target = inheritable_thread_target(SparkSession.active())
        futures = [pool.submit(wrap_target(job), argument) for argument in arguments]
    return [future.result() for future in futures]
