"""Test quality metrics against a pure-Python reference, and thresholds per language and source."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_rows,
    random_words,
)
from tests.samples import make_df
from viewtide.llm.quality import (
    ThresholdConfig,
    document_quality,
    drop_low_quality,
    evaluate_quality,
)
from viewtide.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)

pytestmark = pytest.mark.usefixtures("spark")

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_python_reference():
    rng, fragments = Random(7), [
        "a",
        "b ",
        "é# ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
        "<😀>",
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(300)),
    ]
    repeated = random_words("half", 20)
    rows += [
        (300, prose(1, 49)),
        (301, prose(1, 50)),
        (302, " ".join([*repeated, *random_words("rest", 40), *repeated])),
    ]
    results = evaluate_quality(make_documents_df(rows)).toArrow()
    assert_rows_equal(
        results.select(BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    assert (True, True) not in collect_sorted_rows(results, "base_failed", "kept")


def test_merged_sketches_match_global_sketch_and_meet_error_bound():
    values = [0.0] * 1_000 + np.random.default_rng(7).lognormal(0, 5, 4_001).tolist()
    df = make_df(
        "part int, value double",
        [(n % 7, value) for n, value in enumerate([*values, None])],
    )
    global_sketch_df = build_sketches(df, [], "value", 0.01)
    probabilities = [0.1, 0.25, 0.5, 0.99]
    assert_rows_equal(
        merge_sketches(build_sketches(df, ["part"], "value", 0.01), []),
        global_sketch_df.collect(),
    )
    estimates, undersampled = global_sketch_df.agg(
        estimate_quantiles(probabilities),
        estimate_quantiles(probabilities, min_values=len(values) + 1),
    ).first()
    assert (
        estimates == pytest.approx(np.quantile(values, probabilities), rel=0.01)
        and undersampled is None
    )


def test_thresholds_adapt_to_language_and_source():
    def make_symbol_text(seed: int) -> str:
        return " ".join(f"{word}#" for word in random_words(seed, 120))

    def make_long_word_text(seed: int) -> str:
        return " ".join(word * 3 for word in random_words(seed, 120))

    baselines = {
        ("en", "news"): (prose, 150),
        ("en", None): (make_symbol_text, 30),
        (None, "news"): (make_long_word_text, 30),
    }
    rows = [
        (n, make_text(n), *group)
        for group, (make_text, count) in baselines.items()
        for n in range(count)
    ]
    outliers = [
        (-1, make_symbol_text(0), "en", "news"),
        (-2, make_long_word_text(0), "en", "rare source"),
        (-3, prose(0), None, "rare source"),
        (-4, prose(0).upper(), "rare language", "news"),
        (
            -5,
            "\nok\n".join(random_words(0, 80)) + "\nok\nno\nok\nyes" * 15,
            "en",
            "news",
        ),
    ]
    docs_df = make_documents_df([*rows, rows[0], *outliers, (-6, None)])
    config = ThresholdConfig(min_documents=20)
    rejected_df = (
        evaluate_quality(docs_df, config)
        .filter("NOT kept")
        .select("doc_id", "broken_rules")
    )
    expected_violations = [
        ["symbols"],
        ["word_length"],
        ["word_length"],
        ["capitals"],
        ["duplicate_lines"],
        [],
    ]
    assert_rows_equal(rejected_df, zip(range(-1, -7, -1), expected_violations))
    assert collect_sorted_rows(
        drop_low_quality(docs_df, config)
    ) == collect_sorted_rows(make_documents_df([*rows, rows[0]]))


def test_filter_computes_metrics_once_without_shuffling_text(capsys):
    drop_low_quality(make_documents_df([(1, prose(1))])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_empty_input_returns_no_rows():
    assert (
        evaluate_quality(make_documents_df([])).collect()
        == drop_low_quality(make_documents_df([])).collect()
        == []
    )


def test_sample_document_quality_matches_labels(spark, sample_dir):
    results = document_quality(spark, sample_dir).toArrow()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        results.select(BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    kept_by_id = {
        doc_id: kept
        for doc_id, failed, kept in collect_sorted_rows(
            results, "doc_id", "base_failed", "kept"
        )
        if not failed
    }
    matches = [
        kept_by_id[doc_id] == label
        for doc_id, label in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if doc_id in kept_by_id
    ]
    assert sum(matches) >= 0.95 * len(matches)
