"""Readers for the input tables, each stored in the data directory as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewtide.schemas import HISTORY_TABLES, INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def history_path(data_dir: str, kind: str) -> str:
    """Return the path of the history table for ``kind``, which holds silver rows from previous runs."""
    return table_path(data_dir, HISTORY_TABLES[kind])


def read_history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the silver rows from previous runs, keyed by kind."""
    return {
        kind: read_table(spark, data_dir, name) for kind, name in HISTORY_TABLES.items()
    }


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_struct = lit(None).cast(
        f"struct<{schema}>" if isinstance(schema, str) else schema
    )
    return (
        spark.range(1)
        .filter(lit(False))
        .select(null_struct.alias("row"))
        .select("row.*")
    )
