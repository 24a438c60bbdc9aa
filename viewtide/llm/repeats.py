"""Exact substring deduplication of a corpus, using sharded suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash of its
fixed-length substrings, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Partitioning segments by anchor therefore sends all occurrences of a
window to the same shard, where they are adjacent in the suffix array.

Text is shuffled only when necessary. A segment whose anchor occurs only once cannot repeat. Identical segments
are counted and deduplicated by 128-bit digest before sharding, so duplicates do not cause skew.
An anchor with too many distinct segments is split by re-anchoring their windows on longer substrings.

The same search finds repeated *passages*, where a window is ``min_words`` words and each word is one symbol.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from viewtide.llm.batches import (
    from_byte_buffers,
    map_slices,
    lengths_to_offsets,
    ragged_arange,
    to_python_list,
    to_byte_buffers,
    release_memory,
    mix64,
    iter_slices,
)
from viewtide.llm.expressions import let
from viewtide.llm.induced_sort import SEPARATOR, iter_suffixes_descending
from viewtide.llm.spill import AppendableArray, SpillWorkspace
from viewtide.llm.tables import (
    ROW_KEY,
    select_id_and_text,
    read_corpus,
    row_key_columns,
    row_struct,
    unpack_row_with_text,
)
from viewtide.operators.joins import splittable_join
from viewtide.operators.unions import union_all
from viewtide.session import (
    materialize,
    get_checkpoint_dir,
    staged,
    materialize_parquet,
)
from viewtide.sources import storage

# Upper bound on the shard count. Larger inputs get larger shards instead.
MAX_SHARDS = 200_000
# Passages of more than 50 words rarely repeat by chance, but are usually shorter than 400 bytes.
MIN_PASSAGE_WORDS = 51
# Texts are hashed in chunks of this size. Chunks overlap so that no window is lost at a boundary.
_PART_BYTES = 96 << 10
_RANGE_COLUMNS = [*ROW_KEY, "start", "end"]
_RANGE_SCHEMA = ", ".join(f"{name} long" for name in _RANGE_COLUMNS)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length (``min_bytes``), plus tuning options that do not affect the result.

    A sort task uses about ``memory_bytes`` and spills the rest to ``spill_dir``, a mounted directory. It defaults
    to the shared checkpoint directory if that is mounted. Otherwise shards are sorted in memory.
    """

    min_bytes: int = 400
    shard_bytes: int = 4 << 20
    memory_bytes: int = 128 << 20
    spill_dir: str | None = None


class _WindowStrategy(NamedTuple):
    """Window ``length`` in bytes or words, with the chunking, segmentation and sort functions for that unit."""

    length: int
    parts: Callable[[DataFrame, int], DataFrame]
    cut: Callable[[np.ndarray, np.ndarray, int, int], tuple]
    sort: Callable[
        [int, SpillWorkspace, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ]


def find_repeats(
    documents: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    ``spans`` (``start, end`` in UTF-8 bytes) are the maximal runs covered by windows that also start anywhere
    else, in the same text or another. No occurrence is spared. ``kept`` is the remaining bytes. A null text is
    empty, and a long one is searched whole. Repeated rows are copies of each other, and each gets its row; ids may
    be null or shared. An empty table gives no rows.

    With ``min_words``, ``passages`` follows: the like runs for windows of that many words, however few bytes they
    take and whatever ASCII white space parts the words. They are only reported, and do not change ``kept``.
    """
    return _with_spans(select_id_and_text(documents), config, min_words).select(
        "row.doc_id",
        octet_length("row.text").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans(whole_characters=False).cast("binary").alias("kept"),
        *(["passages"] if min_words else []),
    )


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every character that overlaps a ``find_repeats`` span from ``documents``.

    All rows and columns are preserved, even if the text becomes empty. Null text stays null; ``n_chars`` is recomputed.
    """
    text = when(
        size("spans") > 0, _text_outside_spans(whole_characters=True)
    ).otherwise(col("row.text"))
    return unpack_row_with_text(_with_spans(documents, config), text)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a digest of the remaining bytes.

    The last three columns summarize repeated passages of more than 50 words, including those too short to be removed.
    """
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(
        read_corpus(spark, data_dir, "documents"), min_words=MIN_PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
        (size("passages") > 0).alias("has_repeated_passage"),
    )


def _with_spans(
    documents: DataFrame, config: RepeatSearchConfig, min_words: int | None = None
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``spans`` and, if ``min_words`` is set, its ``passages``."""
    if config.min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    strategies = {
        "spans": _WindowStrategy(
            config.min_bytes, _parts, _segment_bytes, _find_repeats_in_shard
        )
    }
    if min_words is not None:
        if min_words < 2:
            raise ValueError("min_words must be at least 2")
        strategies["passages"] = _WindowStrategy(
            min_words, _select_whole_texts, _segment_words, _find_passages_in_shard
        )
    result = rows = documents.select(*row_key_columns(), row_struct())
    for name, strategy in strategies.items():
        result = result.join(
            _merge_ranges(_find_repeated_ranges(rows, strategy, config), name),
            ROW_KEY,
            "left",
        )
    return result.select(
        "row", *(coalesce(name, array()).alias(name) for name in strategies)
    )


def _merge_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge each row's overlapping or adjacent ``ranges`` into the sorted array column ``output_col``."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias(output_col))
    )


def _find_repeated_ranges(
    rows: DataFrame, strategy: _WindowStrategy, config: RepeatSearchConfig
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union is exactly the repeated windows."""
    chunks = strategy.parts(rows, strategy.length)
    range_dfs = []
    reach = 2 * strategy.length // 3
    while True:
        with staged(_build_segments(chunks, strategy, reach), "segments") as segments:
            duplicates, unresolved = _deduplicate_segments(segments)
        # At reach 1 the anchor is the hash of the whole window, so it cannot be split further.
        is_skewed = (col("anchor_bytes") > config.shard_bytes) & lit(reach > 1)
        bytes_by_skew = dict(
            unresolved.groupBy(is_skewed)
            .agg(F.sum(col("end") - col("start")))
            .collect()
        )
        range_dfs.append(duplicates)
        if False in bytes_by_skew:
            range_dfs.append(
                _sort_shards(
                    _with_segment_bytes(unresolved.filter(~is_skewed), rows),
                    bytes_by_skew[False],
                    strategy,
                    config,
                )
            )
        if True not in bytes_by_skew:
            return union_all(range_dfs)
        chunks = _with_segment_bytes(unresolved.filter(is_skewed), rows)
        reach = max(reach // 16, 1)


def _parts(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Split each text into overlapping ``start, data`` chunks, so that every window falls in exactly one chunk."""
    texts = rows.select(*ROW_KEY, col("row.text").cast("binary").alias("data")).filter(
        F.length("data") >= min_bytes
    )
    starts = explode(sequence(lit(0), F.length("data") - min_bytes, lit(_PART_BYTES)))
    chunk = substring("data", col("start") + 1, lit(_PART_BYTES + min_bytes - 1))
    return texts.withColumn("start", starts).withColumn("data", chunk)


def _select_whole_texts(rows: DataFrame, min_words: int) -> DataFrame:
    """Return ``start, data`` for each text long enough to contain ``min_words`` words."""
    texts = rows.select(
        *ROW_KEY, lit(0).alias("start"), col("row.text").cast("binary").alias("data")
    )
    return texts.filter(F.length("data") >= 2 * min_words - 1)


def _build_segments(
    chunks: DataFrame, strategy: _WindowStrategy, reach: int
) -> DataFrame:
    """Return each segment's ``anchor, digest, periodic`` and range. Anchors are chosen from ``reach`` substrings."""

    def segment_batch(batch: pa.RecordBatch) -> list:
        data, offsets = to_byte_buffers(batch["data"])
        anchors, digests, periodic, starts, ends = strategy.cut(
            data, offsets, strategy.length, reach
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = (batch["start"].to_numpy() - offsets[:-1])[row_indices]
        keys = [batch[name].take(row_indices) for name in ROW_KEY]
        return [anchors, list(digests), periodic, *keys, starts + shift, ends + shift]

    schema = f"anchor long, digest binary, periodic boolean, {_RANGE_SCHEMA}"
    return map_slices(
        chunks.select(*ROW_KEY, "start", "data"),
        segment_batch,
        schema,
        "data",
        _PART_BYTES,
    )


def _segment_bytes(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, reach: int
) -> tuple:
    """Segment concatenated texts by byte windows and return ``anchors, digests, periodic, starts, ends``."""
    substrings = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    anchors, periodic, starts, ends = _segment_by_anchor(
        substrings, 8, offsets, min_bytes, min(reach, min_bytes - 7)
    )
    return anchors, _iter_digests(data, starts, ends), periodic, starts, ends


def _segment_words(
    data: np.ndarray, offsets: np.ndarray, min_words: int, reach: int
) -> tuple:
    """Like ``_segment_bytes``, but for word windows. Digests are computed from word hashes, so whitespace is ignored."""
    starts, ends = _find_word_bounds(data, offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    has_min_words = word_counts >= min_words
    if not has_min_words.any():
        return [], [], [], starts[:0], ends[:0]
    word_mask = np.repeat(has_min_words, word_counts)
    starts, ends = starts[word_mask], ends[word_mask]
    hashes = _hash_words(data, starts, ends)
    anchors, periodic, seg_starts, seg_ends = _segment_by_anchor(
        hashes, 1, lengths_to_offsets(word_counts[has_min_words]), min_words, reach
    )
    return (
        anchors,
        _iter_digests(hashes, seg_starts, seg_ends),
        periodic,
        starts[seg_starts],
        ends[seg_ends - 1],
    )


def _non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 32) & ((data < 9) | (data > 13))


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``starts, ends`` byte offsets of the words in concatenated texts."""
    in_word = np.concatenate([[False], _non_whitespace_mask(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full word, reading it in 8-byte blocks."""
    block_counts = (ends - starts + 7) // 8
    positions = np.repeat(starts, block_counts) + 8 * ragged_arange(block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - positions).astype(np.uint64)
    substrings = np.ndarray(len(data), "<u8", data.tobytes() + bytes(7), strides=1)
    word_blocks = substrings[positions] << 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        mix64(mix64(word_blocks) + remaining_bytes),
        lengths_to_offsets(block_counts)[:-1],
    )


def _iter_digests(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Lazily yield the digest of each range."""
    buffer = memoryview(symbols)
    for start, end in zip(starts.tolist(), ends.tolist()):
        yield xxh3_128_digest(buffer[start:end])


def _segment_by_anchor(
    substrings: np.ndarray,
    width: int,
    offsets: np.ndarray,
    window_size: int,
    reach: int,
) -> tuple[np.ndarray, ...]:
    """Segment concatenated texts, each at least one window long, and return ``anchors, periodic, starts, ends``.

    A window has ``window_size`` symbols, and ``substrings`` encodes the ``width`` symbols starting at each position.
    A segment is periodic if it contains its anchor more than once. Only then can a window repeat within it.
    """

    def mix_hashes(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
        return hashes

    for shift in _doubling_shifts(width, window_size - reach + 1):
        substrings = mix_hashes(substrings[:-shift]) + substrings[shift:]
    anchors = substrings = mix_hashes(substrings).view(np.int64)
    for shift in _doubling_shifts(1, reach):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    past_last_window = offsets[1:] - window_size + 1
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1]
        < past_last_window[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]
    # Only periodic text has the same anchor for more than `reach` consecutive windows.
    segments_per_run = -((run_starts - run_ends) // reach)
    starts = np.repeat(run_starts, segments_per_run) + reach * ragged_arange(
        segments_per_run
    )
    last_window_starts = (
        np.minimum(starts + reach, np.repeat(run_ends, segments_per_run)) - 1
    )
    anchor_positions = np.flatnonzero(substrings[: len(anchors)] == anchors)
    periodic = np.searchsorted(anchor_positions, starts) < np.searchsorted(
        anchor_positions, last_window_starts
    )
    return anchors[starts], periodic, starts, last_window_starts + window_size


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element covers ``target_width`` positions."""
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicate segments, and one occurrence of each segment that still needs suffix sorting.

    An anchor needs sorting if it has a non-duplicated segment that is periodic or shares it with a different segment.
    """
    anchor_recurs = (count("*") > 1) | bool_or("periodic")
    recurring_anchors = (
        segments.groupBy("anchor")
        .agg(anchor_recurs.alias("recurs"))
        .filter("recurs")
        .select("anchor")
    )
    candidates = materialize_parquet(
        splittable_join(segments, recurring_anchors, ["anchor"]), "candidates"
    )
    distinct_segments = materialize(
        candidates.groupBy("anchor", "digest", "periodic")
        .agg(count("*").alias("copies"), F.min(struct(*_RANGE_COLUMNS)).alias("first"))
        .select("anchor", "digest", "periodic", "copies", "first.*")
    )
    unresolved_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(
            F.sum(col("end") - col("start")).alias("anchor_bytes"),
            (anchor_recurs & (F.min("copies") == 1)).alias("open"),
        )
        .filter("open")
    )
    duplicates = splittable_join(
        candidates, distinct_segments.filter("copies > 1").select("digest"), ["digest"]
    )
    unresolved = splittable_join(distinct_segments, unresolved_anchors, ["anchor"])
    return duplicates.select(*_RANGE_COLUMNS), materialize(
        unresolved.select("anchor", "anchor_bytes", *_RANGE_COLUMNS)
    )


def _with_segment_bytes(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. Grouping by row before the join avoids copying a long text per segment."""

    def slice_segments(data: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "data", _slice_bytes(data, seg["start"], seg["end"])
            ),
        )

    segments_by_row = segments.groupBy(*ROW_KEY).agg(
        collect_list(struct("anchor", "start", "end")).alias("wanted")
    )
    return (
        rows.join(segments_by_row, ROW_KEY)
        .select(*ROW_KEY, inline(_apply_to_text_bytes(slice_segments)))
        .drop("end")
    )


def _sort_shards(
    segments: DataFrame,
    n_bytes: int,
    strategy: _WindowStrategy,
    config: RepeatSearchConfig,
) -> DataFrame:
    spark = segments.sparkSession
    checkpoint_uri = urlparse(storage.qualify_path(spark, get_checkpoint_dir(spark)))
    workspace = SpillWorkspace(
        config.memory_bytes,
        config.spill_dir
        or (checkpoint_uri.path if checkpoint_uri.scheme == "file" else None),
    )
    n_shards = min(
        max(-(-n_bytes // config.shard_bytes), spark.sparkContext.defaultParallelism),
        MAX_SHARDS,
    )

    def filter_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_slices = iter_slices(batch["data"], _PART_BYTES)
        return batch.filter(
            np.concatenate(
                [
                    _repeat_candidate_mask(batch[row_slice], strategy)
                    for row_slice in row_slices
                ]
            )
        )

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return strategy.sort(
            strategy.length, workspace, map(filter_candidates, batches)
        )

    return (
        segments.repartition(n_shards, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_shard, _RANGE_SCHEMA)
    )


def _repeat_candidate_mask(
    segments: pa.RecordBatch, strategy: _WindowStrategy
) -> np.ndarray:
    """Flag the ``segments`` (sorted by anchor) that may contain a repeat. Many share an anchor but no window hash."""
    data, offsets = to_byte_buffers(segments["data"])
    hashes, _, _, starts, _ = strategy.cut(data, offsets, strategy.length, 1)
    order = np.argsort(hashes)
    matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[matches]] = is_duplicate[order[matches + 1]] = True
    anchors = segments["anchor"].to_numpy()
    # The first and last anchors may have more segments outside this slice.
    is_boundary_anchor = (anchors == anchors[0]) | (anchors == anchors[-1])
    return is_boundary_anchor | np.logical_or.reduceat(
        is_duplicate, np.searchsorted(starts, offsets[:-1])
    )


def _find_repeats_in_shard(
    min_bytes: int, workspace: SpillWorkspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of windows that are a prefix of at least two suffixes of the shard's segments."""
    symbols = AppendableArray(workspace, np.uint8)
    origins = AppendableArray(workspace, np.int64)
    n_symbols = 0
    segment_offsets = AppendableArray(workspace, np.int64)
    for batch in batches:
        data, offsets = to_byte_buffers(batch["data"])
        # Byte 255 never occurs in UTF-8, so adding one frees a symbol for the separator.
        symbols.append(np.insert(data + 1, offsets[1:], SEPARATOR))
        segment_offsets.append(n_symbols + offsets[:-1] + np.arange(len(batch)))
        origins.append(
            np.column_stack([batch[name].to_numpy() for name in (*ROW_KEY, "start")])
        )
        n_symbols += len(data) + len(batch)

    segment_offsets = segment_offsets.finish()
    origins = origins.finish().reshape(-1, 3)
    for run_starts, run_ends in _find_repeated_runs(
        symbols.finish(), min_bytes, workspace
    ):
        segment_indices = np.searchsorted(segment_offsets, run_starts, "right") - 1
        row_id, row_hash, start_in_text = origins[segment_indices].T
        shift = start_in_text - segment_offsets[segment_indices]
        yield pa.record_batch(
            [row_id, row_hash, run_starts + shift, run_ends + shift + min_bytes - 1],
            _RANGE_COLUMNS,
        )


def _find_passages_in_shard(
    min_words: int, workspace: SpillWorkspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like ``_find_repeats_in_shard``, but with one symbol per word. The shard's vocabulary is held in memory."""
    symbols = AppendableArray(workspace, np.int32)
    ranges = AppendableArray(workspace, np.int64)
    vocabulary = {}
    for batch in batches:
        data, offsets = to_byte_buffers(batch["data"])
        starts, ends = _find_word_bounds(data, offsets)
        first_words = np.searchsorted(starts, offsets)
        words = from_byte_buffers(
            data[_non_whitespace_mask(data)], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_ids = np.array(
            [
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in to_python_list(words.dictionary)
            ]
        )
        symbols.append(
            np.insert(word_ids[words.indices.to_numpy()], first_words[1:], SEPARATOR)
        )
        shift = batch["start"].to_numpy() - offsets[:-1]
        origins = np.column_stack(
            [*(batch[name].to_numpy() for name in ROW_KEY), shift, shift]
        )
        origins = origins.repeat(np.diff(first_words) + 1, 0)
        origins[:, 2] += np.insert(starts, first_words[1:], 0)
        origins[:, 3] += np.insert(ends, first_words[1:], 0)
        ranges.append(origins)

    row_id, row_hash, starts, ends = ranges.finish().reshape(-1, 4).T
    for first_words, run_ends in _find_repeated_runs(
        symbols.finish(), min_words, workspace
    ):
        yield pa.record_batch(
            [
                row_id[first_words],
                row_hash[first_words],
                starts[first_words],
                ends[run_ends + min_words - 2],
            ],
            _RANGE_COLUMNS,
        )


def _find_repeated_runs(
    symbols: np.ndarray, window_size: int, workspace: SpillWorkspace
) -> Iterator[np.ndarray]:
    """Yield blocks of ``starts, ends`` for runs of positions whose next ``window_size`` symbols also occur elsewhere."""
    is_repeated = workspace.zeros(len(symbols), np.int8)
    prev_position = 0
    for positions, lcp in iter_suffixes_descending(symbols, workspace):
        matches = np.flatnonzero(lcp >= window_size)
        is_repeated[positions[matches]] = is_repeated[
            np.where(matches > 0, positions[matches - 1], prev_position)
        ] = 1
        prev_position = positions[-1]
    release_memory()

    for block_start in range(0, len(symbols), 16 * workspace.block_rows):
        block = is_repeated[block_start : block_start + 16 * workspace.block_rows]
        yield block_start + np.flatnonzero(np.diff(np.pad(block, 1))).reshape(-1, 2).T


def _text_outside_spans(whole_characters: bool) -> Column:
    """Return the bytes of ``row.text`` outside ``spans`` as a string. ``whole_characters`` ensures valid UTF-8."""

    def remove_spans(data: Column) -> Column:
        def align_offset(offset: Column, direction: int) -> Column:
            if not whole_characters:
                return offset
            candidates = [offset + direction * step for step in range(4)]
            return coalesce(
                *(
                    when(
                        ~_slice_bytes(data, pos, pos + 1).between(b"\x80", b"\xbf"), pos
                    )
                    for pos in candidates
                )
            )

        starts = array_prepend(col("spans.end"), lit(0).cast("long"))
        ends = array_append(col("spans.start"), F.length(data).cast("long"))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: _slice_bytes(
                data, align_offset(start, 1), align_offset(end, -1)
            ),
        )
        return array_join(gaps.cast("array<string>"), "")

    return _apply_to_text_bytes(remove_spans)


def _apply_to_text_bytes(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the bytes of ``row.text``. Binding the whole struct lets all joins reuse one shuffle of it."""
    return let(col("row"), lambda row: let(row["text"].cast("binary"), func))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(
        data, (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
    )
