"""Test secret scanning against Python's regular expressions. All credentials here are fake test data."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.samples import make_df
from viewtide.llm.secrets import (
    document_secrets,
    find_secrets,
    peak_entropy,
    redact_secrets,
)

pytestmark = pytest.mark.usefixtures("spark")

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
RANDOM_SECRET = "q7Zr2LmX9vKd4TbW8yHc3NfJ"
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def expected_base_spans(text: str | None, whole: bool = False) -> list[tuple]:
    return sorted(
        (match.start(0 if whole else group), pattern_index, kind, match.end(group))
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def test_pattern_spans_match_python_regex():
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "secret",
        "AKIA",
        "ABCD1234",
        HEX_SECRET,
        "ab",
        " : ",
        "é ",
        *"=\"'😀\n",
    ]
    rng = Random(2)
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(500)),
    ]
    rows += [(500, "token=secret = abcdefghij"), (501, f"é {HEX_SECRET} " * 20_000)]
    assert_rows_equal(
        find_secrets(make_documents_df(rows), classes=()),
        [(doc_id, expected_base_spans(text)) for doc_id, text in rows],
    )


def test_sliding_window_entropy_matches_brute_force():
    def shannon_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = Random(3)
    tokens = [
        "".join(rng.choices("abcdef"[: 1 + n % 6], k=rng.randint(1, 60)))
        for n in range(200)
    ]
    entropy_df = make_df("run string", [(token,) for token in tokens]).select(
        "run", peak_entropy(col("run"), "abcdef", 8)
    )
    windows = {
        token: [token[i : i + 8] for i in range(len(token) - 7)] for token in tokens
    }
    assert_rows_equal(
        entropy_df,
        [
            (token, max(map(shannon_entropy, windows[token]), default=None))
            for token in tokens
        ],
    )


def test_flags_high_entropy_tokens_and_ignores_benign_ones():
    benign_tokens = [
        "550e8400-e29b-41d4-a716-446655440000",
        "31415926535897932384626433",
        "uncopyrightableswordfight",
        "getUniqueBackgroundWithMapsViaFile",
        "/usr/lib/python3/dist-packages/WORK_FLOW",
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "ab" * 10 + "-" * 40,
    ]
    rows = [
        (1, f"é {RANDOM_SECRET}."),
        (2, "z" * 500 + RANDOM_SECRET),
        (3, HEX_SECRET[:24].upper()),
        (4, " ".join(benign_tokens)),
    ]
    expected = [
        (1, [(2, 4, "entropy_base64", 26)]),
        (2, [(0, 4, "entropy_base64", 524)]),
    ]
    assert_rows_equal(
        find_secrets(make_documents_df(rows)),
        [*expected, (3, [(0, 3, "entropy_hex", 24)]), (4, [])],
    )


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches():
    result_df = find_secrets(
        make_documents_df([(1, f"{HEX_SECRET} {RANDOM_SECRET}")]),
        allow_list=["^9f86", "^q7Z"],
    )
    assert_rows_equal(result_df, [(1, [(0, 2, "hex", 32)])])


def test_redaction_merges_overlapping_spans_and_preserves_other_data():
    rows_with_secrets = [
        (1, f'😀 token = "x{HEX_SECRET}.y" and {RANDOM_SECRET}'),
        (2, f"{HEX_SECRET} é"),
    ]
    documents_df = make_documents_df(EDGE_CASE_TEXTS + rows_with_secrets)
    redacted_df = redact_secrets(documents_df, "***")
    expected = [*EDGE_CASE_TEXTS, (1, '😀 token = "***" and ***'), (2, "*** é")]
    assert redacted_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars", "spans"),
        [
            (doc_id, text, None if text is None else len(text), "extra")
            for doc_id, text in expected
        ],
    )
    assert (
        redact_secrets(documents_df.limit(0)).collect()
        == find_secrets(documents_df.limit(0)).collect()
        == []
    )


def test_scans_sample_documents_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    def build_expected_summary(text: str) -> tuple:
        spans = expected_base_spans(text, whole=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        return (
            *(sum(span[2] == kind for span in spans) for kind in BASE_PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    result_df = document_secrets(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        result_df.drop("spans"),
        [(doc_id, *build_expected_summary(text)) for doc_id, text in rows],
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_summary_starts_assignment_span_at_key_and_checks_value_length(spark, tmp_path):
    text = f'😀\x00\r\u2028API_Key = "{HEX_SECRET}" password=1234567 AKIA{"A" * 12} AKIA{"A" * 11}'
    make_df("doc_id long, text string", [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(1, 1, "assign:4:47,hex:15:47,access:66:82"), (2, 0, "")]
    assert_rows_equal(
        document_secrets(spark, str(tmp_path)),
        [
            (doc_id, n, n, n, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for doc_id, n, spans in expected
        ],
    )
