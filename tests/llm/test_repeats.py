"""Test suffix sorting against a naive sort, and repeat removal against brute-force window counts."""

import hashlib
import os
import re
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    read_sample_rows,
)
from viewtide.llm.induced_sort import iter_suffixes_descending
from viewtide.llm.repeats import (
    RepeatSearchConfig,
    find_repeats,
    remove_repeats,
    repeated_passages,
)
from viewtide.llm.spill import SpillWorkspace


def brute_force_byte_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window_size])
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                mask[i : i + window_size] = b"x" * window_size
        cleaned = b"".join(
            text[slice(*gap.span())] for gap in re.finditer(b"\0+", mask)
        )
        results.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", mask)],
                cleaned,
            )
        )
    return results


def brute_force_word_repeats(rows: list[tuple], window_size: int) -> list[list[tuple]]:
    """Return each row's byte spans covered by word n-grams that occur more than once."""
    texts = [(text or "").encode() for _, text in rows]
    windows = []
    for text in texts:
        words, word_spans = text.split(), [
            word.span() for word in re.finditer(rb"\S+", text)
        ]
        bounds = enumerate(zip(word_spans, word_spans[window_size - 1 :]))
        windows.append(
            [
                (b" ".join(words[i : i + window_size]), first[0], last[1])
                for i, (first, last) in bounds
            ]
        )
    counts = Counter(window for doc_windows in windows for window, _, _ in doc_windows)
    results = []
    for text, doc_windows in zip(texts, windows):
        mask = bytearray(len(text))
        for window, start, end in doc_windows:
            if counts[window] > 1:
                mask[start:end] = b"x" * (end - start)
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


@pytest.mark.parametrize("memory_bytes", [64, 40_000, 1 << 27])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    rng = Random(memory_bytes)
    for _ in range(80):
        alphabet = range(1, rng.choice([2, 3, 4, 9, 256]))
        strings = [
            bytes(rng.choices(alphabet, k=rng.randrange(40))) * rng.choice([1, 3])
            for _ in range(3)
        ]
        text = b"".join(
            string + b"\0" for string in rng.choices(strings, k=rng.randrange(7))
        )
        suffixes = {i: text[i : text.index(0, i)] for i in range(len(text)) if text[i]}
        suffix_array = sorted(suffixes, key=suffixes.get, reverse=True)
        lcp = [
            len(os.path.commonprefix([suffixes.get(a, b""), suffixes[b]]))
            for a, b in zip([None, *suffix_array], suffix_array)
        ]
        blocks = iter_suffixes_descending(
            np.frombuffer(text, np.uint8), SpillWorkspace(memory_bytes, str(tmp_path))
        )
        assert [pair for block in blocks for pair in zip(*block)] == list(
            zip(suffix_array, lcp)
        )


def test_sort_spills_to_disk_when_shard_exceeds_memory_limit(tmp_path):
    text = np.frombuffer(
        prose("shard", 200_000).encode().replace(b"\n", b"\0") + b"\0", np.uint8
    )

    def profile_sort(spill_dir: str | None) -> tuple[bytes, int]:
        digest = hashlib.sha256()
        tracemalloc.start()
        for block in iter_suffixes_descending(text, SpillWorkspace(4 << 20, spill_dir)):
            digest.update(np.column_stack(block))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return digest.digest(), peak_bytes

    (spilled_digest, spilled_peak), (in_memory_digest, in_memory_peak) = profile_sort(
        str(tmp_path)
    ), profile_sort(None)
    assert (
        spilled_digest == in_memory_digest
        and spilled_peak < 6 << 20 < in_memory_peak / 3
        and not list(tmp_path.iterdir())
    )


def make_repetitive_texts() -> list[tuple]:
    """Build rows with exact duplicates, near-duplicates, a shared passage in many contexts, and periodic text."""
    original = prose("original", 80)
    passage = prose("passage", 12)
    texts = [original] * 20 + [replace_words(original, n, 79 - n) for n in range(30)]
    texts += [
        f"{prose(n, 15)} {passage[: 30 + n]} {prose(-n, 15)}" for n in range(1, 70)
    ]
    return list(
        enumerate([*texts, "a" * 39, "b" * 40, "c" * 41, "xyz" * 200, "😀" * 11])
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_bytes": 1_500, "memory_bytes": 100_000}],
    ids=["roomy", "crowded"],
)
def test_byte_spans_match_brute_force(spark, limits):
    rows = make_repetitive_texts() + EDGE_CASE_TEXTS
    assert_rows_equal(
        find_repeats(make_documents_df(rows), RepeatSearchConfig(40, **limits)),
        brute_force_byte_repeats(rows, 40),
    )


@pytest.mark.parametrize(
    ("min_words", "limits"),
    [(2, {}), (51, {}), (7, {"shard_bytes": 600, "memory_bytes": 100_000})],
)
def test_word_passages_match_brute_force(spark, min_words, limits):
    # Synthetic cases: periodic word sequences, and words that differ only in the middle or by a NUL byte.
    url_texts = [
        " ".join(f"https://example.org/{n}/{i}/index.html" for i in range(60))
        for n in range(2)
    ]
    texts = [
        "a " * 51,
        "b " * 52,
        "c d e " * 90,
        "f " * 50 + "g",
        "f " * 50 + "\0g",
        "f " * 50 + "g\0",
        *url_texts,
    ]
    edge_cases = [(doc_id, text and text[:120_000]) for doc_id, text in EDGE_CASE_TEXTS]
    rows = [*make_repetitive_texts(), *edge_cases, *enumerate(texts, 1_000)]
    expected = [
        (*row, spans)
        for row, spans in zip(
            brute_force_byte_repeats(rows, 400),
            brute_force_word_repeats(rows, min_words),
        )
    ]
    assert_rows_equal(
        find_repeats(make_documents_df(rows), RepeatSearchConfig(**limits), min_words),
        expected,
    )


def test_reports_passages_over_fifty_words_regardless_of_byte_length(spark, tmp_path):
    words = [f"w{n:02}" for n in range(51)]
    texts = [
        " ".join(["one", *words, "two"]),
        "\r\n".join(["é", *words]),
        " ".join(words[:50]),
        words[50],
        None,
    ]
    make_documents_df(enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = repeated_passages(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select(
            "doc_id",
            "n_removed",
            "n_passage_bytes",
            "n_passages",
            "has_repeated_passage",
        ),
        [
            (0, 0, 203, 1, True),
            (1, 0, 253, 1, True),
            *((n, 0, 0, 0, False) for n in (2, 3, 4)),
        ],
    )


def test_texts_below_min_words_have_no_passages(spark):
    result_df = find_repeats(
        make_documents_df(enumerate(["x" * 300, "x" * 300, " " * 300])), min_words=51
    )
    assert_rows_equal(
        result_df.select("doc_id", "passages"), [(0, []), (1, []), (2, [])]
    )
    assert find_repeats(make_documents_df([]), min_words=51).collect() == []


def test_finds_repeats_when_many_segments_share_an_anchor(spark):
    phrase = prose("phrase")[:30]
    rows = [(n, f"{prose(n, 4)}{phrase}{prose(-n, 4)}") for n in range(1, 1_500)]
    assert_rows_equal(
        find_repeats(make_documents_df(rows), RepeatSearchConfig(40)),
        brute_force_byte_repeats(rows, 40),
    )


def test_repeat_must_reach_min_length_within_each_document(spark):
    long_text, first, second = (
        prose(seed, 40_000).encode("ascii", "ignore").decode() for seed in range(3)
    )
    boundary = 96 << 10
    texts = [
        long_text,
        f"<{long_text[boundary - 200 : boundary + 200]}>",
        f"<{long_text[:399]}>",
        first[:500],
        second[:500],
    ]
    result_df = find_repeats(
        make_documents_df(enumerate([*texts, first[200:500] + second[:300]]))
    )
    expected = [
        (0, [(boundary - 200, boundary + 200)]),
        (1, [(1, 401)]),
        (2, []),
        (3, []),
        (4, []),
        (5, []),
    ]
    assert_rows_equal(result_df.select("doc_id", "spans"), expected)


def test_remove_repeats_preserves_character_boundaries_and_schema(spark):
    passage = prose("passage")
    documents_df = make_documents_df(
        [*EDGE_CASE_TEXTS, (1, f"one é{passage}é two"), (2, f"three ©{passage}è four")]
    )
    cleaned_df = remove_repeats(documents_df)
    expected = [
        *((n, "" if n == -5 else text) for n, text in EDGE_CASE_TEXTS),
        (1, "one  two"),
        (2, "three  four"),
    ]
    assert cleaned_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(make_documents_df([])).collect() == []


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    removal_stats = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, spans, cleaned in brute_force_byte_repeats(rows, 400)
    ]
    passage_stats = [
        (sum(end - start for start, end in spans), len(spans), bool(spans))
        for spans in brute_force_word_repeats(rows, 51)
    ]
    assert_rows_equal(
        repeated_passages(spark, sample_dir),
        [left + right for left, right in zip(removal_stats, passage_stats)],
    )
