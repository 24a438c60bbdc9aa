"""Convert raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage handles
texts of any length without truncation, accepts nulls in any column, and returns no rows for empty input. All but
the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from viewtide.llm import near_duplicates, packing, quality, repeats, secrets
from viewtide.llm.tables import read_corpus
from viewtide.llm.token_cache import tokenizer_file
from viewtide.session import materialize_parquet

# A 50-word passage is about 300 bytes, so this threshold also catches passages of 50 shorter words.
MIN_PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates are kept."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, as a single row even if duplicated."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages from the remaining documents. Rows whose text is null or becomes empty are kept."""
    return repeats.remove_repeats(docs, repeats.RepeatSearchConfig(MIN_PASSAGE_BYTES))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts (null as empty) and pack them into sequences. Return one row per chunk with its token ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
