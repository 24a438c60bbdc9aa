"""Readers for the landing zone, stored either as folders of raw files or as a table with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.functions.names import unescape_file_name
from viewtide.schemas import KINDS, INPUT_SCHEMAS
from viewtide.sources import storage
from viewtide.sources.tables import empty_table

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` is a Parquet table of landing files rather than the root of the landing folders."""
    return path.rstrip("/").endswith(".parquet")


def to_landing_rows(scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` scan to ``file_name, folder, landed_at, body``.

    Names come from the scan's metadata, so filters on them prune files without opening them.
    Spark ignores empty files and files whose names start with a dot or an underscore.
    """

    def build_segment_expr(index: int) -> str:
        return f"url_decode(replace(split_part(_metadata.file_path, '/', {index}), '+', '%2B'))"

    return scan.select(
        unescape_file_name(build_segment_expr(-1)),
        unescape_file_name(build_segment_expr(-2)),
        "modificationTime",
        col("content").cast("string"),
    ).toDF("file_name", "folder", "landed_at", "body")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the files currently in the landing zone as ``file_name, folder, landed_at, body``.

    ``path`` is either the parent of the search, channels and videos folders, or a table into which
    an upstream job packs them. The table avoids the overhead of listing many small files.
    """
    storage.require_exists(spark, path)
    if is_parquet_table(path):
        return spark.read.schema(INPUT_SCHEMAS["landing_files"]).parquet(path)
    folders = [
        f"{path}/{kind}" for kind in KINDS if storage.exists(spark, f"{path}/{kind}")
    ]
    if not folders:
        return empty_table(spark, INPUT_SCHEMAS["landing_files"])
    return to_landing_rows(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
