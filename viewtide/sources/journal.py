"""An append-only commit log for atomic metadata updates."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from viewtide.sources import storage


class Journal:
    """A folder of JSON entries numbered consecutively from 1, where the latest holds the current state.

    An entry is only numbered once it is fully written, so a failed write leaves the current
    state unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def count(self) -> int:
        """Count the entries using binary search, since streaming jobs append one per micro-batch."""

        def is_missing(entry_number: int) -> bool:
            return not storage.exists(self.spark, self._entry_path(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        entry_number = self.count()
        return (
            json.loads(storage.read_text(self.spark, self._entry_path(entry_number)))
            if entry_number
            else None
        )

    def required(self) -> dict:
        """Return the latest entry, raising ``FileNotFoundError`` if the journal is empty."""
        entry = self.latest()
        if entry is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path} yet")
        return entry

    def append(self, entry: dict) -> None:
        """Atomically commit ``entry`` as the current state."""
        storage.create_file(
            self.spark,
            self._entry_path(self.count() + 1),
            json.dumps(entry, indent=2).encode(),
        )

    def _entry_path(self, entry_number: int) -> str:
        return f"{self.path}/{entry_number:012d}.json"
