"""Byte-level BPE implemented as a binary tree reduction.

Encoded byte strings form a monoid: combining two gives the encoding of their concatenated bytes, which
differs from the concatenated token lists only near the boundary. A string can therefore be encoded by
encoding each half and re-encoding around the boundary. Decoded tokens form a monoid under concatenation.
"""

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from viewtide.llm.batches import map_slices, to_byte_buffers
from viewtide.llm.tables import select_id_and_text, read_corpus
from viewtide.llm.token_cache import (
    ENCODE_BATCH_SIZE,
    SPLIT_PATTERN,
    WordCache,
    tokenizer_file,
)
from viewtide.session import ship_library

LEAF_BYTES = 16
LEAF_TOKENS = 4_096
_NO_MERGE = 1 << 62


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps token bytes to token ids and must include every single byte."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self._ranks = ranks
        self._leaf_bytes = leaf_bytes
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._words = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )

    def decode(self, ids: pa.Array) -> bytes:
        """Decode one list of token ids to bytes. Out-of-range ids raise an error, and null ids are skipped."""
        if len(ids) <= LEAF_TOKENS:
            return to_byte_buffers(self._tokens.take(ids))[0].tobytes()
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null lists stay null."""
        return pa.array(
            [self.decode(ids.values) if ids.is_valid else None for ids in id_lists],
            pa.binary(),
        )

    def reduce(self, piece: bytes) -> list[bytes]:
        """Tokenize ``piece`` by recursively encoding its halves and joining the results."""
        if len(piece) <= self._leaf_bytes:
            return self._merge(piece)
        # Split at a power of two to keep the re-encoded boundary windows small for periodic text.
        split_idx = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.reduce(piece[:split_idx]), self.reduce(piece[split_idx:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Combine two token lists into the encoding of their concatenated bytes.

        A token list is a valid encoding if and only if every adjacent pair re-encodes to itself, because the
        first merge across any boundary would also occur for that pair in isolation. This already holds within
        ``left``, ``right`` and the re-encoded window. Once it also holds at both edges of the window, no token
        outside it can change. Until then, the window doubles on each unstable side.
        """
        n_left = n_right = 1
        while left and right:
            window = self._merge(b"".join(left[-n_left:] + right[:n_right]))
            left_stable = n_left >= len(left) or self._stable(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._stable(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left = n_left * (1 if left_stable else 2)
            n_right = n_right * (1 if right_stable else 2)
        return left + right

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self._merge(first + second) == [first, second]

    def _merge(self, piece: bytes) -> list[bytes]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        pair_ranks = [
            get_rank(piece[i : i + 2], _NO_MERGE) for i in range(len(piece) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            tokens[i] = merged = tokens[i] + tokens.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(tokens[i - 1] + merged, _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(merged + tokens[i + 1], _NO_MERGE)
        return tokens

    def _encode_word(self, word: bytes) -> bytes:
        tokens = []
        for piece in map(str.encode, self._pieces(word.decode())):
            tokens += [piece] if piece in self._ranks else self.reduce(piece)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes) -> BytePairCodec:
    """Build a codec from ``.tiktoken`` file contents. Each worker reuses the codec and its cache across tasks."""
    entries = map(bytes.split, filter(None, rank_file.splitlines()))
    return BytePairCodec(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def encode_documents(
    documents_df: DataFrame, ranks_path: str, with_decoded: bool = False
) -> DataFrame:
    """``doc_id, ids`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    Each match of the split pattern is encoded on its own, and no token is special. Null and empty texts have
    no ids, and long ones are encoded whole. Repeated rows and null ids each get their row, and an empty table gives
    none. ``with_decoded`` adds the bytes that the ids decode to. Only the calling process reads ``ranks_path``.
    """
    rank_file = Path(ranks_path).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = load_codec(rank_file)
        ids = codec.encode(batch["text"])
        return [
            batch["doc_id"],
            ids,
            *([codec.decode_all(ids)] if with_decoded else []),
        ]

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_slices(
        select_id_and_text(documents_df), encode_batch, schema, limit=ENCODE_BATCH_SIZE
    )


def decode_ids(ids: Column | str, ranks_path: str) -> Column:
    """Decode a column of token id arrays to bytes. Null arrays stay null."""
    ship_library(SparkSession.active())
    rank_file = Path(ranks_path).read_bytes()

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(load_codec(rank_file).decode_all, batches)

    return decode(ids)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents_df = read_corpus(spark, data_dir, "documents")
    return encode_documents(
        documents_df, tokenizer_file("byte_bpe_50k.tiktoken"), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
