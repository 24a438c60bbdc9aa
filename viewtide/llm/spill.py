"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

import sys
import tempfile
from collections import deque
from dataclasses import dataclass
from itertools import groupby
from typing import IO

import numpy as np


@dataclass(frozen=True)
class SpillWorkspace:
    """An approximate memory budget (``memory_bytes``) and a spill directory (``folder``, or None to disable spilling).

    Spill files are anonymous, so they are cleaned up however the task exits.
    """

    memory_bytes: int = 128 << 20
    folder: str | None = None

    @property
    def block_rows(self) -> int:
        """Number of rows to process per block, leaving headroom for intermediate arrays."""
        return max(self.memory_bytes // 2_048, 4)

    def overflows(self, n_bytes: int) -> bool:
        """Return whether an array or queue of this size should spill. Several share the memory budget at once."""
        return self.folder is not None and n_bytes > self.memory_bytes // 4

    def file(self) -> IO[bytes]:
        """Create an empty temporary spill file."""
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if not self.overflows(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class AppendableArray:
    """A spillable, append-only array that is read after all writes are done."""

    def __init__(self, workspace: SpillWorkspace, dtype: type):
        self._workspace = workspace
        self._dtype = dtype
        self._held = bytearray()
        self._file: IO[bytes] | None = None

    def append(self, values: np.ndarray) -> None:
        """Append ``values``, spilling to disk if needed."""
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if self._file or self._workspace.overflows(len(self._held)):
            self._file = self._file or self._workspace.file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all values as one array. Nothing can be appended afterwards."""
        if not self._file:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketPriorityQueue:
    """A disk-backed monotone priority queue of integer tuples, consumed in non-decreasing key order.

    A tuple's key is its first field. Keys are range-partitioned into buckets at ``bounds``. Each bucket holds blocks in
    insertion order, so every tuple is written and read at most once. The consumer must sort the keys within a bucket.
    """

    def __init__(self, bounds: np.ndarray, workspace: SpillWorkspace, n_fields: int):
        self.bounds = bounds
        self._workspace = workspace
        self._none = np.empty((0, n_fields), np.int64)
        self._bands: list[deque[np.ndarray | tuple[int, int]]] = [
            deque() for _ in bounds[1:]
        ]
        self._held_bytes = 0
        self._file: IO[bytes] | None = None

    def push(self, tuples: np.ndarray, in_front: bool = False) -> None:
        """Append ``tuples``, which must be sorted by key, to their buckets, or prepend them if ``in_front`` is set."""
        offsets = np.searchsorted(tuples[:, 0], self.bounds)
        enqueue = deque.appendleft if in_front else deque.append
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            enqueue(
                self._bands[bucket],
                block := tuples[offsets[bucket] : offsets[bucket + 1]].copy(),
            )
            self._held_bytes += sys.getsizeof(block)
        if self._workspace.overflows(self._held_bytes):
            self._spill()

    def pop(self, bucket: int, min_rows: float = np.inf) -> np.ndarray:
        """Pop blocks from the front of ``bucket`` until at least ``min_rows`` tuples are collected or it is empty."""
        blocks = [self._none]
        pending = self._bands[bucket]
        while pending and min_rows > 0:
            blocks.append(self._fetch(pending.popleft()))
            min_rows -= len(blocks[-1])
        return np.concatenate(blocks)

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        """Write all in-memory blocks to disk, merging adjacent ones to reduce the number of offsets to track."""
        self._file = self._file or self._workspace.file()
        self._file.seek(0, 2)
        block_rows = self._workspace.block_rows
        for bucket, blocks in enumerate(self._bands):
            self._bands[bucket] = spilled = deque()
            for in_memory, run in groupby(
                blocks, lambda block: isinstance(block, np.ndarray)
            ):
                if in_memory:
                    merged = np.concatenate(list(run))
                    chunks = (
                        merged[start : start + block_rows]
                        for start in range(0, len(merged), block_rows)
                    )
                    run = [
                        (self._file.tell(), self._file.write(chunk)) for chunk in chunks
                    ]
                spilled += run
        self._held_bytes = 0

    def _fetch(self, entry: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(entry, np.ndarray):
            self._held_bytes -= sys.getsizeof(entry)
            return entry
        offset, n_bytes = entry
        self._file.seek(offset)
        return np.frombuffer(self._file.read(n_bytes), np.int64).reshape(
            -1, self._none.shape[1]
        )
