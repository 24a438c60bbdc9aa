"""Helpers for vectorized text processing over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.session import ship_library

SLICE_BYTES = 1 << 20
# Added to each row's text size so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of at most ``limit`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, sized by the bytes in ``column``, to build the output columns. No shuffle."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[column], limit):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)
            release_memory()

    return df.mapInArrow(process_batches, schema)


def release_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused across tasks, and the Arrow and NumPy allocators each retain freed memory the other needs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[codes[i]]``, from text ``owners[i]``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace (space, and tab through carriage return) and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    text_ids = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().fill_null(0).to_numpy()
    )
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return EncodedWords(text_ids[is_nonempty], codes[is_nonempty], encoded.dictionary)


def to_python_list(values: pa.Array) -> list:
    """Convert an array to a list. Several times faster than ``to_pylist`` for string and binary arrays."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
