"""Corpus table schemas, and the row key and column helpers shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from viewtide.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ["row_id", "row_hash"]


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def coalesce_to_empty(col_name: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit("")).alias(col_name)


def select_id_and_text(documents: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id, text`` and ``extra_cols``, dropping other columns so they cannot collide with new ones."""
    return documents.select(
        col("doc_id").cast("long"), coalesce_to_empty("text"), *extra_cols
    )


def row_key_columns() -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(0)).alias("row_id"),
        xxhash64(doc_id, coalesce_to_empty("text")).alias("row_hash"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing ``text`` and recomputing ``n_chars`` if present."""
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in rows.schema["row"].dataType.names:
        row = row.withField("n_chars", length("new_text").cast("long"))
    return (
        rows.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
