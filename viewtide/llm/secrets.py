"""Credential detection and redaction, using only built-in Spark functions and no shuffle.

Three regex patterns detect common formats. In addition, every long run of a single character class is a
candidate, and is flagged as a secret if any sliding window over it has high enough entropy to look random.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_letters, digits, hexdigits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

from viewtide.llm.expressions import let, prefix_scan
from viewtide.llm.tables import (
    select_id_and_text,
    coalesce_to_empty,
    read_corpus,
    row_struct,
    unpack_row_with_text,
)


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose capture ``group`` is a secret if at least ``min_length`` long. The group must end the match.

    The span covers that group. With ``whole_match`` it also covers the prefix, such as the name in an assignment.
    """

    kind: str
    regex: str
    min_length: int
    group: int = 0
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def regex(self) -> str:
        """Return a regex matching runs of at least ``window`` characters from the alphabet."""
        escaped_chars = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"[{escaped_chars}]{{{self.window},}}+"


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}+", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}+", 32),
)
WHOLE_MATCH_PATTERNS = tuple(replace(pattern, whole_match=True) for pattern in PATTERNS)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 20, 3.0),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 20, 3.8),
)

# Known high-entropy false positives. Each regex is searched for anywhere in the candidate.
ALLOW_LIST = (
    r"^[0-9]+$",  # numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^(?:[A-Za-z][a-z]{2,}+|[+/_-])++$",  # words, including camel case
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[+/_-]++|$))++$",  # paths, slugs and constants
    r"(?i)example|placeholder|changeme|x{6}",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
)

REDACTED = "[SECRET]"


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    patterns: Sequence[SecretPattern] = PATTERNS,
) -> DataFrame:
    """``doc_id, spans`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    A span is ``start, order, kind, end`` in code points, end exclusive. Spans are sorted by start, and ties by
    ``order``, the place of the kind among the patterns and classes. The matches of ``patterns`` are all there.
    A run of high entropy is added unless the allow-list matches it or a pattern found the same span. Null and
    empty texts have no spans, long ones are scanned whole, and repeated rows each get their row. An empty table
    gives no rows.
    """
    spans = _find_secret_spans(col("text"), patterns, classes, allow_list)
    return select_id_and_text(documents).select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    replacement: str = REDACTED,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each contiguous range covered by ``find_secrets`` spans with a single ``replacement``.

    All rows and columns are preserved. Null text stays null; ``n_chars`` is recomputed.
    """
    rows_with_spans = documents.select(
        row_struct(),
        _find_secret_spans(
            coalesce_to_empty("text"), PATTERNS, classes, allow_list
        ).alias("spans"),
    )
    text, spans = col("row.text"), col("spans")

    def redact_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, index: Column) -> Column:
            is_new_range = (index == 0) | (span["start"] > max_ends[index])
            return when(
                is_new_range,
                concat(slice_text(max_ends[index], span["start"]), lit(replacement)),
            )

        trailing_text = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_span), ""), trailing_text)

    running_max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    redacted = let(
        split(text, ""),
        lambda characters: let(
            running_max_ends, lambda ends: redact_text(characters, ends)
        ),
    )
    return unpack_row_with_text(
        rows_with_spans, when(size(spans) > 0, redacted).otherwise(text)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of their whole-match spans, and all spans as text."""
    spans = col("spans")

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(
        read_corpus(spark, data_dir, "documents"), patterns=WHOLE_MATCH_PATTERNS
    ).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in PATTERNS),
        sha2(
            format_spans(F.filter(spans, lambda span: span.order < len(PATTERNS))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of ``window`` consecutive characters of ``candidate``.

    Given character counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. Sliding the window
    changes two counts, so the sum is updated with two table lookups. Returns null if the candidate is shorter than
    the window.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = lit(
        [curr - prev for prev, curr in zip(entropy_terms, entropy_terms[1:])]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def scan_windows(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            counts = acc.counts
            incoming = codes[index]
            outgoing = get(codes, index - window)
            total = (
                acc.total
                + term_deltas[counts[incoming]]
                - coalesce(term_deltas[counts[outgoing] - 1], lit(0.0))
            )
            new_counts = transform(
                counts,
                lambda n, code: when(code == incoming, n + 1)
                .when(code == outgoing, n - 1)
                .otherwise(n),
            )
            min_total = when(index >= window - 1, least(acc.least, total))
            return when(incoming == outgoing, acc).otherwise(
                make_state(new_counts, total, min_total)
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        indices = transform(codes, lambda _, index: index)
        return aggregate(
            indices,
            initial_state,
            slide_window,
            lambda acc: math.log2(window) - acc.least / window,
        )

    return let(
        transform(split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1),
        scan_windows,
    )


def _find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern],
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
) -> Column:
    """Return the sorted spans detected in ``text`` by all patterns and character classes."""

    def label_ranges(ranges: Column, order: int, kind: str) -> Column:
        label_fields = lit(order).alias("order"), lit(kind).alias("kind")
        return transform(
            ranges, lambda packed: struct(_start(packed), *label_fields, _end(packed))
        )

    def build_spans(pattern_ranges: Column) -> Column:
        ranges = [pattern_ranges[order] for order in range(len(patterns))]
        ranges += [
            array_except(
                _find_high_entropy_ranges(text, char_class, allow_list),
                flatten(pattern_ranges),
            )
            for char_class in classes
        ]
        kinds = [detector.kind for detector in (*patterns, *classes)]
        return sort_array(concat(*map(label_ranges, ranges, range(len(kinds)), kinds)))

    return let(
        array(*(_find_pattern_ranges(text, pattern) for pattern in patterns)),
        build_spans,
    )


def _find_pattern_ranges(text: Column, pattern: SecretPattern) -> Column:
    """Return the packed ranges of secrets matching ``pattern``. A match that is too short still consumes its input."""

    def extract_secret(match: Column) -> Column:
        return regexp_extract(match.value, pattern.regex, pattern.group)

    matches = F.filter(
        _find_regex_matches(text, pattern.regex),
        lambda match: length(extract_secret(match)) >= pattern.min_length,
    )
    return transform(
        matches,
        lambda match: _pack_range(
            match.end, match.value if pattern.whole_match else extract_secret(match)
        ),
    )


def _find_high_entropy_ranges(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    """Return the packed ranges of high-entropy runs of ``char_class`` that do not match the allow-list."""
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def is_secret(match: Column) -> Column:
        entropy = peak_entropy(match.value, char_class.alphabet, char_class.window)
        return ~match.value.rlike(allow_regex) & (entropy >= char_class.min_bits)

    return transform(
        F.filter(_find_regex_matches(text, char_class.regex()), is_secret),
        lambda run: _pack_range(run.end, run.value),
    )


def _pack_range(end: Column, value: Column) -> Column:
    """Pack start and end into one long, because Spark's array set operations use hashing for numbers but not structs."""
    return shiftleft((end - length(value)).cast("long"), 32) + end


def _start(packed: Column) -> Column:
    return shiftright(packed, 32).cast("int").alias("start")


def _end(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF).cast("int").alias("end")


def _find_regex_matches(text: Column, regex: str) -> Column:
    """Return ``value, end`` for the leftmost non-overlapping matches. Ends are prefix sums of gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, regex), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            try_add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(regex), 0), add_end_offsets)
