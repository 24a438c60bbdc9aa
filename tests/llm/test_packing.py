"""Test that packed sequences contain every document's tokens exactly once."""

import struct
import zlib
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
)
from viewtide.llm.packing import assemble_sequences, pack_documents, packed_pieces
from viewtide.llm.token_cache import tokenizer_file

pytestmark = pytest.mark.usefixtures("spark")


def encode_packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_are_contiguous_and_reconstruct_documents(name):
    rng, path = Random(5), tokenizer_file(name)
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, "".join(rng.choices(FRAGMENTS, k=n % 50))) for n in range(2_000)),
    ]
    chunks = (
        pack_documents(make_documents_df(rows).repartition(5), path, 64)
        .orderBy("sequence_id", "offset")
        .toArrow()
        .to_pylist()
    )
    reconstructed, position = [], 0
    for chunk in chunks:
        assert divmod(position, 64) == (chunk["sequence_id"], chunk["offset"])
        assert 0 < chunk["length"] == len(chunk["ids"]) // 4 <= 64 - chunk["offset"]
        position += chunk["length"]
        if chunk["start"] == 0:
            reconstructed.append((chunk["doc_id"], chunk["doc_tokens"], bytearray()))
        assert (chunk["doc_id"], 4 * chunk["start"]) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(chunk["ids"])
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len(ids := encode_packed_ids(tokenizer, text)) // 4, bytearray(ids))
        for doc_id, text in rows
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)


def test_sequences_record_document_boundaries_and_only_last_is_padded():
    chunks_df = pack_documents(
        make_documents_df([(1, "a a a a"), (2, None)]).coalesce(1),
        tokenizer_file("byte_bpe_50k.json"),
        4,
    )
    assert collect_sorted_rows(assemble_sequences(chunks_df, 4, padding_id=7)) == [
        (0, struct.pack("<4I", 64, 257, 257, 257), 4, ((1, 0, 4, 0),)),
        (1, struct.pack("<4I", 1, 1, 7, 7), 2, ((1, 4, 1, 0), (2, 0, 1, 1))),
    ]


def test_empty_input_returns_no_chunks():
    assert (
        pack_documents(
            make_documents_df([]), tokenizer_file("byte_bpe_50k.json")
        ).collect()
        == []
    )


def test_sample_documents_are_packed_without_shuffling_tokens(
    spark, sample_dir, capsys
):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    chunks_df = packed_pieces(spark, sample_dir)
    ids = {
        doc_id: encode_packed_ids(tokenizer, text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    chunks = collect_sorted_rows(chunks_df, "doc_id", "start", "length", "ids_crc32")
    assert all(
        zlib.crc32(ids[doc_id][4 * start : 4 * (start + length)]) == crc
        for doc_id, start, length, crc in chunks
    )
    assert 4 * sum(chunk[2] for chunk in chunks) == sum(map(len, ids.values()))
    chunks_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
