"""Document quality filtering with adaptive thresholds per language and source.

Quality signals are computed for every text. Mergeable quantile sketches estimate their distribution for
each language and source, and a document is rejected if any of its signals is an outlier in its group.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from viewtide.llm.batches import (
    to_python_list,
    to_byte_buffers,
    release_memory,
    iter_slices,
    split_words,
)
from viewtide.llm.quantile_sketch import (
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from viewtide.llm.tables import coalesce_to_empty, read_corpus, row_struct
from viewtide.operators.joins import splittable_join
from viewtide.session import materialize, ship_library

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)
GROUP_COLUMNS = ["lang", "source"]
SYMBOLS = b"#*$%&|<>"
WHITESPACE = " \t\n\v\f\r"

# Base rules: reject texts that are too short or too repetitive, regardless of language or source.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Broadcast the thresholds table if it has at most this many rows (about 10 MB).
BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class Rule:
    """An upper bound, plus a lower bound if ``two_sided``, on the ratio ``part / whole`` of two ``COUNT_COLUMNS``.

    ``min_spread`` is a floor on the interquartile range (IQR). Without it, a signal that is zero for most
    of a group would reject every text with a nonzero value.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.04),
    Rule("capitals", "n_capital_words", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.13),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class ThresholdConfig:
    """Settings for deriving outlier thresholds from a group's quartiles.

    The thresholds are ``Q1 - tolerance * IQR`` and ``Q3 + tolerance * IQR``. A source with fewer than
    ``min_documents`` in a language falls back to the language's quartiles, and a language with fewer falls back
    to those of the corpus. ``relative_error`` bounds the relative error of each estimated quartile.
    """

    rules: Sequence[Rule] = RULES
    tolerance: float = 4.0
    min_documents: int = 200
    relative_error: float = 0.005


def evaluate_quality(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules`` for each document.

    Only ``doc_id, text, lang, source`` are read. A null or empty text has no words and fails the base rules.
    A null language or source forms its own group. Duplicate rows are each counted and returned, and empty
    input returns no rows. A signal equal to its threshold passes. Texts are read once, in full, and are
    never shuffled.
    """
    metrics = materialize(_compute_metrics(documents, col("doc_id").cast("long")))
    evaluated = _apply_rules(
        metrics, _compute_thresholds(metrics, config), config.rules
    )
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        *COUNT_COLUMNS[5:],
        "broken_rules",
    )


def compute_quality_thresholds(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return a ``low, high`` struct per rule for each ``lang, source``; null if no text passes the base rules."""
    return _compute_thresholds(materialize(_compute_metrics(documents)), config)


def drop_low_quality(
    documents: DataFrame, config: ThresholdConfig = ThresholdConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns. Texts are read twice but not shuffled."""
    evaluated = _apply_rules(
        _compute_metrics(documents, row_struct()),
        compute_quality_thresholds(documents, config),
        config.rules,
    )
    return evaluated.where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and pass/fail result for every document in the corpus."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def _compute_metrics(documents: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return ``passthrough_columns``, the ``GROUP_COLUMNS``, the ``COUNT_COLUMNS`` and ``base_failed`` for each row."""
    ship_library(documents.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _compute_text_counts(texts[row_slice])
                    for row_slice in iter_slices(texts)
                ]
            )
            release_memory()

    # The generator blocks predicate pushdown, so downstream filters do not evaluate the UDF a second time.
    counts = documents.select(
        *passthrough_columns,
        *GROUP_COLUMNS,
        inline(array(compute_counts(coalesce_to_empty("text")))),
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    return counts.withColumn("base_failed", base_failed)


def _compute_thresholds(metrics: DataFrame, config: ThresholdConfig) -> DataFrame:
    """Compute each group's thresholds from sketches built per task and merged at source, language and corpus level."""
    signals = array(
        *(when(~col("base_failed"), rule.signal()) for rule in config.rules)
    )
    signal_values = metrics.select(
        *GROUP_COLUMNS, posexplode(signals).alias("rule", "signal")
    )
    source_sketches = materialize(
        build_sketches(
            signal_values, [*GROUP_COLUMNS, "rule"], "signal", config.relative_error
        )
    )

    def compute_quartiles(keys: list[str], min_documents: int, alias: str) -> DataFrame:
        return (
            merge_sketches(source_sketches, keys)
            .groupBy(*keys)
            .agg(estimate_quantiles([0.25, 0.75], min_documents).alias(alias))
        )

    groups = compute_quartiles(
        [*GROUP_COLUMNS, "rule"], config.min_documents, "of_source"
    )
    groups = splittable_join(
        groups,
        compute_quartiles(["lang", "rule"], config.min_documents, "of_lang"),
        ["lang", "rule"],
    )
    groups = splittable_join(
        groups, compute_quartiles(["rule"], 1, "of_corpus"), ["rule"]
    )
    groups = groups.withColumn(
        "quartiles", coalesce("of_source", "of_lang", "of_corpus")
    )

    def compute_bounds(rule: Rule) -> Column:
        q1 = col("quartiles")[0]
        q3 = col("quartiles")[1]
        margin = config.tolerance * greatest(q3 - q1, lit(rule.min_spread))
        return struct(
            (q1 - margin if rule.two_sided else lit(0.0)).alias("low"),
            (q3 + margin).alias("high"),
        )

    rule_bounds = (
        F.max(when(col("rule") == i, compute_bounds(rule))).alias(rule.name)
        for i, rule in enumerate(config.rules)
    )
    return materialize(groups.groupBy(*GROUP_COLUMNS).agg(*rule_bounds))


def _apply_rules(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Join ``metrics`` to ``thresholds`` and add the ``broken_rules`` and ``kept`` columns."""
    if thresholds.count() <= BROADCAST_GROUPS:
        thresholds = broadcast(thresholds)
    violations = [
        when(
            ~rule.signal().between(col(rule.name)["low"], col(rule.name)["high"]),
            rule.name,
        )
        for rule in rules
    ]
    joined = splittable_join(metrics, thresholds, GROUP_COLUMNS, "left")
    joined = joined.withColumn(
        "broken_rules", array_compact(array(*violations).cast("array<string>"))
    )
    return joined.withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_COLUMNS`` for each text, inspecting each distinct word in the slice only once."""
    text_indices, codes, vocabulary = split_words(texts)

    def sum_per_text(word_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)).astype(np.int64)

    data, offsets = to_byte_buffers(vocabulary)
    symbol_counts = np.diff(
        np.searchsorted(
            np.flatnonzero(np.isin(data, list(SYMBOLS), kind="table")), offsets
        )
    )
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    is_all_caps = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False) & (
        word_lengths > 1
    )
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(WHITESPACE)]
        for text in to_python_list(texts)
    ]
    counts = {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(word_lengths[codes]),
        "n_symbols": sum_per_text(symbol_counts[codes]),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_per_text(
            _in_repeated_trigram(text_indices, codes, len(vocabulary))
        ),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capital_words": sum_per_text(is_all_caps[codes]),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _in_repeated_trigram(
    text_indices: np.ndarray, codes: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag each word that is part of a trigram repeated within its text. Dictionary codes make the matching exact."""
    bigram_ids, _ = pd.factorize(
        (text_indices[:-2] * vocab_size + codes[:-2]) * vocab_size + codes[1:-1]
    )
    starts = np.flatnonzero(
        (text_indices[:-2] == text_indices[2:])
        & (np.bincount(bigram_ids)[bigram_ids] > 1)
    )
    trigram_ids, _ = pd.factorize(bigram_ids[starts] * vocab_size + codes[starts + 2])
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated
