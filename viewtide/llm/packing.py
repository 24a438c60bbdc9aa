"""Pack documents into training sequences by concatenating their tokens and splitting them into fixed-length chunks."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    substring,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from viewtide.llm.batches import (
    from_byte_buffers,
    map_slices,
    lengths_to_offsets,
    to_python_list,
    to_byte_buffers,
)
from viewtide.llm.tables import select_id_and_text, read_corpus
from viewtide.llm.token_cache import (
    ENCODE_BATCH_SIZE,
    ID_TYPE,
    WordCache,
    tokenizer_file,
)
from viewtide.session import materialize_parquet

SEQUENCE_LENGTH = 2_048
END_ID = 1
# Broadcast the partition offsets (12 bytes each) if there are at most this many partitions.
BROADCAST_PARTITIONS = 4_000_000
_WORDS_PER_CALL = 128


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per segment (the part of a document within one sequence).

    The columns are ``doc_id``, ``start`` (in the document), ``length``, ``ids`` (little-endian uint32 token
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). Only the last sequence can be partial.

    ``documents`` provides ``doc_id, text`` in packing order; other columns are ignored. ``eos_id`` is appended to
    every document, so a null or empty text encodes to that single token. A long text spans as many sequences as
    it needs. Duplicate rows and rows with null ids are all packed, and empty input returns no rows.

    The first pass tokenizes each partition, assigns partition-local offsets and materializes the result, which also
    keeps the order stable across retries. The second adds each partition's global offset. Tokens are never shuffled.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded = materialize_parquet(
        _encode(documents, Path(tokenizer_path).read_text(encoding="utf-8"), eos_id),
        "tokens",
    )
    with_offsets = encoded.join(
        _compute_partition_offsets(encoded), "partition"
    ).select(
        "doc_id",
        "ids",
        "doc_tokens",
        (col("partition_start") + col("local_start")).alias("first"),
    )
    sequence_ids = expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    doc_start = col("first")
    segment_start = greatest(doc_start, sequence_start)
    length = (
        least(doc_start + col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    bytes_per_id = ID_TYPE.itemsize
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        substring(
            "ids",
            (bytes_per_id * (segment_start - doc_start) + 1).cast("int"),
            (bytes_per_id * length).cast("int"),
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Build ``sequence_id, ids, n_tokens, boundaries`` from ``pack_documents`` output, padding ``ids`` to full length."""
    boundary = F.struct("doc_id", "start", "length", "offset").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(F.struct("offset", "ids", boundary))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment_ids: concat(acc, segment_ids)
    )
    padded = rpad(
        ids, ID_TYPE.itemsize * sequence_length, lit(struct.pack("<I", padding_id))
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.boundary").alias("boundaries"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus and return each segment's position in the training sequences, with a CRC32 of its token ids."""
    segments = pack_documents(
        read_corpus(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _encode(documents: DataFrame, definition: str, eos_id: int) -> DataFrame:
    """Tokenize each document and record its partition id and its token offset within that partition."""
    next_offset = 0

    def encode_batch(batch: pa.RecordBatch) -> list:
        nonlocal next_offset
        ids, offsets = _get_encoder(definition)(batch["text"])
        ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )
        starts, next_offset = next_offset + offsets[:-1], next_offset + offsets[-1]
        partition_ids = np.full(len(starts), TaskContext.get().partitionId(), np.int32)
        return [
            batch["doc_id"],
            partition_ids,
            starts,
            np.diff(offsets),
            from_byte_buffers(ids, offsets * ID_TYPE.itemsize),
        ]

    schema = "doc_id long, partition int, local_start long, doc_tokens long, ids binary"
    return map_slices(
        select_id_and_text(documents), encode_batch, schema, limit=ENCODE_BATCH_SIZE
    )


def _compute_partition_offsets(encoded: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. Skips the ``ids`` column and collects one count per partition."""
    token_counts = dict(
        sorted(encoded.groupBy("partition").agg(F.sum("doc_tokens")).collect())
    )
    starts = list(accumulate(token_counts.values(), initial=0))[:-1]
    table = pa.table(
        {
            "partition": pa.array(token_counts, pa.int32()),
            "partition_start": pa.array(starts, pa.int64()),
        }
    )
    offsets = encoded.sparkSession.createDataFrame(table)
    return broadcast(offsets) if len(token_counts) <= BROADCAST_PARTITIONS else offsets


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts as flat token ids and offsets. It is cached per worker across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(id_) or "")
            for id_ in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_texts(texts: list[bytes]) -> list[bytes]:
        encodings = tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    def encode_words(words: list[bytes]) -> list[bytes]:
        """Encode words, concatenating those that tokenize independently and splitting the result by byte length.

        This amortizes the overhead of a tokenizer call, which costs as much as encoding a word.
        """
        joinable = [
            word for word in words if word[0] == 0x20 and 0x20 < word[-1] < 0x7F
        ]
        chunks = [
            b"".join(joinable[start : start + _WORDS_PER_CALL])
            for start in range(0, len(joinable), _WORDS_PER_CALL)
        ]
        ids = np.frombuffer(b"".join(encode_texts(chunks)), ID_TYPE)
        word_offsets = np.searchsorted(
            lengths_to_offsets(token_lengths[ids]),
            lengths_to_offsets(list(map(len, joinable))),
        )
        ids_by_word = dict(
            zip(
                joinable,
                to_python_list(from_byte_buffers(ids, word_offsets * ID_TYPE.itemsize)),
            )
        )
        remaining_ids = iter(
            encode_texts([word for word in words if word not in ids_by_word])
        )
        return [ids_by_word.get(word) or next(remaining_ids) for word in words]

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_bytes, offsets = to_byte_buffers(
            pa.array(encode_texts(to_python_list(texts.cast(pa.large_binary()))))
        )
        return id_bytes.view(ID_TYPE), offsets // ID_TYPE.itemsize

    return (
        WordCache(encode_words).encode
        if _supports_word_cache(json.loads(definition))
        else encode_uncached
    )


def _supports_word_cache(config: dict) -> bool:
    """Check that per-word encoding with ``WordCache`` matches whole-text encoding and that tokens cover every byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search(r"[^!-~]|[,.]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )
