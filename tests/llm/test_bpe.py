"""Test the tree-based BPE encoder against tiktoken."""

import base64
import hashlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
)
from tests.samples import make_df
from viewtide.llm.bpe import (
    BytePairCodec,
    decode_ids,
    encode_documents,
    token_round_trip,
)
from viewtide.llm.token_cache import SPLIT_PATTERN, WordCache, tokenizer_file


def read_ranks(name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    entries = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("leaf_bytes", [1, 16])
def test_encoding_matches_tiktoken_and_round_trips(name, leaf_bytes):
    rng, ranks = Random(4), read_ranks(name)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(1_500)]
    texts += [
        " " + "a" * 10_001,
        "ab" * 3_000,
        " " * 5_000 + "x",
        "0" * 4_097,
        "".join(rng.choices("eth", k=9_000)),
    ]
    codec = BytePairCodec(ranks, leaf_bytes)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert codec.decode_all(ids).to_pylist() == [text.encode() for text in texts]


def test_join_is_associative_with_cascading_merges():
    # In this synthetic vocabulary later byte pairs merge first, so a change at the end cascades back to the start.
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        bytes([byte, byte + 1]): 600 - byte for byte in range(255)
    }
    codec = BytePairCodec(ranks, leaf_bytes=1)
    data = bytes(range(101))
    expected = [data[:1], *(data[i : i + 2] for i in range(1, 101, 2))]
    for start, end in [(0, 100), (50, 100), (33, 34), (101, 101)]:
        a, b, c = map(codec.reduce, (data[:start], data[start:end], data[end:]))
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )


def test_cache_retains_recently_used_words_and_evicts_others():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words)
        or [len(word).to_bytes(4, "little") for word in words],
        2,
    )
    for text in ("kept a bb", "kept c dd", "kept e ff", "kept a bb"):
        assert cache.encode(pa.array([text]))[0].tolist() == [4, 2, 3]
    assert (misses.count(b"kept"), misses.count(b" a")) == (1, 2)


def test_edge_case_rows(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encode = make_tiktoken_encoder(read_ranks())
    encoded_df = encode_documents(make_documents_df(EDGE_CASE_TEXTS), path).withColumn(
        "decoded", decode_ids("ids", path)
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, encode(text or ""), (text or "").encode())
            for doc_id, text in EDGE_CASE_TEXTS
        ],
    )
    assert_rows_equal(
        make_df("ids array<int>", [(None,)]).select(decode_ids("ids", path)), [(None,)]
    )
    assert encode_documents(make_documents_df([]), path).collect() == []


def test_sample_documents_match_tiktoken_and_round_trip(spark, sample_dir):
    encode = make_tiktoken_encoder(read_ranks())

    def expected_digests(text: str) -> tuple:
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        token_round_trip(spark, sample_dir),
        [(doc_id, *expected_digests(text)) for doc_id, text in rows],
    )
