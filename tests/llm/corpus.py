"""Helpers for building small test corpora. All generated text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import make_df
from viewtide.llm.tables import SCHEMAS
from viewtide.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id row_hash new_text spans start end data bag weight own first counts kept n_words symbols ids score "
    "toxic partition title block shard place rank"
).split()

# Text fragments that tokenizers may split on.
FRAGMENTS = [
    *"aeth ,.'s\n\t\r1é漢😀\x1c\x85\xa0\u2003\u0301",
    "  ",
    "'ll",
    "ing",
    "<|endoftext|>",
    "=" * 30,
]

_SYLLABLES = "an be co del er fi gu ho in jo ka lu me no or pa qui ré so tü".split()


def random_words(seed: object, count: int) -> list[str]:
    rng = Random(repr(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 120) -> str:
    """Generate a text of ``count`` random words, 12 per line."""
    words = random_words(seed, count)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, count, 12)
    )


def replace_words(text: str, *indices: int) -> str:
    """Return ``text`` with the words at ``indices`` replaced by placeholders."""
    return " ".join(
        f"edit{index}" if index in indices else word
        for index, word in enumerate(text.split())
    )


# (doc_id, text) pairs covering nulls, blanks, a very long text, a duplicate row, and one id with two texts.
EDGE_CASE_TEXTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, prose("long", 200_000)),
    (-5, prose("repeated")),
    (-5, prose("repeated")),
    (-6, prose("one of two")),
    (-6, prose("two of two")),
    (None, prose("unnamed")),
    (
        -7,
        "😀 a\0b\N{NO-BREAK SPACE}c\N{IDEOGRAPHIC SPACE} \x1c 漢字 e\N{COMBINING ACUTE ACCENT}'s  \n",
    ),
]


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, ...)`` tuples, plus extra columns with conflicting names."""
    return with_conflicting_columns(make_df(SCHEMAS["documents"], rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pyarrow.parquet.read_table(
        table_path(sample_dir, table), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
