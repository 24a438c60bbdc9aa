"""A Parquet table with atomic, exactly-once upserts whose cost scales with the batch size."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide.sources import storage
from viewtide.sources.journal import Journal
from viewtide.sources.tables import empty_table

MergeFn = Callable[[DataFrame], DataFrame]

COMPACTION_FAN_IN = 8


class KeyedTable:
    """A merge-on-read table with one row per key, stored as one layer of changes per batch.

    ``fold`` must reduce any mix of changes and its own output to one row per key, regardless of batching. An upsert
    writes only its own reduced batch. Compaction runs once ``COMPACTION_FAN_IN`` layers accumulate and the oldest is no
    larger than the rest combined. This keeps the layer count low and rewrites a row only as the table doubles in size.

    A single journal entry commits both the layer and its batch ID, so readers never see a partial batch and a failed
    write has no effect. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, fold: MergeFn):
        self.spark = spark
        self.path = path
        self.fold = fold
        self.data_folder = f"{storage.qualify_path(spark, path)}/data"
        self._journal = Journal(spark, f"{path}/_journal")

    def create(self, change_schema: StructType) -> None:
        """Create an empty table so that it is readable before the first upsert. No-op if the table exists."""
        if not self._journal.count():
            schema = self.fold(empty_table(self.spark, change_schema)).schema
            self._journal.append(
                {"schema": schema.toNullable().jsonValue(), "batch": None, "layers": {}}
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        state = self._journal.required()
        rows = self._read_layers(state, state["layers"])
        return self.fold(rows) if len(state["layers"]) > 1 else rows

    def upsert(self, changes: DataFrame, batch: int | None = None) -> bool:
        """Upsert ``changes``, or skip them and return False if ``batch`` does not exceed the last committed batch ID."""
        self.create(changes.schema)
        state = self._journal.required()
        if batch is not None:
            if state["batch"] is not None and batch <= state["batch"]:
                return False
            state["batch"] = batch
        state = self._put(changes, state, kept=len(state["layers"]))
        layer_sizes = list(state["layers"].values())
        for start_index in range(len(layer_sizes) - COMPACTION_FAN_IN + 1):
            if layer_sizes[start_index] <= sum(layer_sizes[start_index + 1 :]):
                self._merge(state, start_index)
                break
        return True

    def compact(self) -> None:
        """Merge all layers so that each key is stored once."""
        state = self._journal.required()
        if len(state["layers"]) > 1:
            self._merge(state, 0)

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by compaction and failed writes."""
        active_layers = self._journal.required()["layers"]
        layers = storage.list_folder(self.spark, self.data_folder)
        return [
            f"{self.data_folder}/{layer}"
            for layer in layers
            if layer not in active_layers
        ]

    def _read_layers(self, state: dict, layers: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        folders = [f"{self.data_folder}/{layer}" for layer in layers]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )

    def _merge(self, state: dict, start_index: int) -> None:
        self._put(
            self._read_layers(state, list(state["layers"])[start_index:]),
            state,
            kept=start_index,
        )

    def _put(self, rows: DataFrame, state: dict, kept: int) -> dict:
        """Commit the reduced ``rows`` as a new layer on top of the ``kept`` oldest layers and return the new state."""
        layer_id = uuid.uuid4().hex
        folder = f"{self.data_folder}/{layer_id}"
        storage.register_owned_folders(folder)
        self.fold(rows).write.parquet(folder)
        layers = dict(list(state["layers"].items())[:kept]) | {
            layer_id: storage.size(self.spark, folder)
        }
        self._journal.append({**state, "layers": layers})
        return {**state, "layers": layers}
