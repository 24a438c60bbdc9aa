"""A catalog table and its CSV copy, both replaced atomically on each publish."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last
from pyspark.sql.types import StructType

from viewtide.sources import storage
from viewtide.sources.csv_copy import read_csv, write_csv
from viewtide.sources.journal import Journal

# The session catalog is shared across threads, so each table name has its own lock.
_catalog_locks: dict[tuple[str, str], threading.Lock] = {}


@dataclass(frozen=True)
class PublishedTable:
    """The table ``database.name``, stored under the fully qualified path ``folder``.

    Each release is written to new folders. Readers switch over only once both formats are complete:
    the table location is updated and the CSV folder is renamed to ``csv_path``. In-flight table queries
    therefore keep their files, and a failed write leaves the previous release active.
    If the process stops during the rename, the next ``publish`` or ``register`` completes it.
    """

    spark: SparkSession
    folder: str
    database: str
    name: str
    schema: str
    highest_first: str | None = None

    @property
    def csv_path(self) -> str:
        """The path of the CSV copy, which is stable across releases."""
        return f"{self.folder}/csv/{self.name}"

    def publish(
        self, rows: DataFrame, input_versions: Mapping[str, int] | None = None
    ) -> None:
        """Replace the table and its CSV copy with ``rows``, computed only once, and record the input versions."""
        self._swap_copy()
        release_id = uuid.uuid4().hex
        parquet_path, staging_path = (
            f"{parent}/{release_id}" for parent in self._release_parents
        )
        storage.register_owned_folders(parquet_path, staging_path)
        self._in_order(rows).write.parquet(parquet_path)
        write_csv(
            self._in_order(self.spark.read.schema(self.schema).parquet(parquet_path)),
            staging_path,
        )
        # The previous CSV copy moves back to its staging path, which is owned only by the run that wrote it.
        swap = {
            "staged": staging_path,
            "replaced": self.release().get("staged", f"{staging_path}-replaced"),
        }
        self._journal.append(
            {
                "parquet": parquet_path,
                "csv": self.csv_path,
                "built_from": input_versions,
                **swap,
            }
        )
        self.register()

    def register(self) -> None:
        """Promote the current release's CSV copy and register its table in the session catalog."""
        self._swap_copy()
        with self._catalog_lock:
            self._point_catalog_at(self._journal.required()["parquet"])

    @contextmanager
    def in_catalog(self) -> Iterator[None]:
        """Pin the table's entry in the session catalog to the current release for the duration of the block."""
        with self._catalog_lock:
            self._point_catalog_at(self._journal.required()["parquet"])
            yield

    def release(self) -> dict:
        """Return the current ``parquet`` and ``csv`` paths and ``built_from`` versions, or ``{}`` if unpublished."""
        return self._journal.latest() or {}

    def read(self) -> DataFrame:
        """Read the current release without using the catalog."""
        return self.spark.read.schema(self.schema).parquet(
            self._journal.required()["parquet"]
        )

    def read_in_order(self) -> DataFrame:
        """Read the current release, sorted descending by ``highest_first`` if it is set."""
        return self._in_order(self.read())

    def read_copy(self) -> DataFrame:
        """Read the CSV copy."""
        return read_csv(self.spark, self.csv_path, self.schema)

    def read_all_files(self) -> DataFrame:
        """Read the table's retained Parquet and CSV files across all releases."""
        parquet_folders, csv_folders = map(self._folders_in, self._release_parents)
        parquet_rows = self.spark.read.schema(self.schema).parquet(*parquet_folders)
        return parquet_rows.union(
            read_csv(self.spark, [self.csv_path, *csv_folders], self.schema)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders of previous and failed releases."""
        folders = (
            folder
            for parent in self._release_parents
            for folder in self._folders_in(parent)
        )
        active_folders = [self.release().get(key) for key in ("parquet", "staged")]
        return [folder for folder in folders if folder not in active_folders]

    @property
    def _catalog_lock(self) -> threading.Lock:
        return _catalog_locks.setdefault((self.database, self.name), threading.Lock())

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/releases/{self.name}")

    @property
    def _release_parents(self) -> tuple[str, str]:
        return (
            f"{self.folder}/database/{self.name}",
            f"{self.folder}/staging/{self.name}",
        )

    def _folders_in(self, parent: str) -> list[str]:
        return [f"{parent}/{name}" for name in storage.list_folder(self.spark, parent)]

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(desc_nulls_last(self.highest_first))
            if self.highest_first
            else rows
        )

    def _swap_copy(self) -> None:
        """Move the current release's CSV copy to ``csv_path`` if it is still staged, rolling back on failure."""
        staging_path, backup_path = map(self.release().get, ("staged", "replaced"))
        if not staging_path or not storage.exists(self.spark, staging_path):
            return
        if storage.exists(self.spark, self.csv_path):
            storage.move(self.spark, self.csv_path, backup_path)
        try:
            storage.move(self.spark, staging_path, self.csv_path)
        except Exception:
            if storage.exists(self.spark, backup_path):
                storage.move(self.spark, backup_path, self.csv_path)
            raise

    def _point_catalog_at(self, parquet_path: str) -> None:
        database_params = {"name": self.database, "folder": f"{self.folder}/database"}
        table_params = {"name": f"{self.database}.{self.name}", "folder": parquet_path}
        sql = self.spark.sql
        sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            database_params,
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema}) USING parquet LOCATION :folder",
            table_params,
        )
        if (
            self.spark.table(table_params["name"]).columns
            != StructType.fromDDL(self.schema).names
        ):
            raise ValueError(
                f"the catalog already has a table {table_params['name']} with other columns"
            )
        sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", table_params)
