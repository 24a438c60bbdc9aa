"""Parse, validate and deduplicate captures from landing files.

Landing files are rows of ``file_name, folder, landed_at, body``. A *capture* is a file named
``<folder>-<phrase>-<yyyy-MM-dd>-<HHmmss>.json`` in the search, channels or videos folder. It is
*valid* if its body is a single complete JSON object with an ``items`` array. Functions that do not
compare captures within a day also support streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from viewtide.functions import names
from viewtide.functions.answers import parse_response
from viewtide.functions.utc import utc_date
from viewtide.operators.ranking import first_per_group

# Minimal item schema needed to validate a file; the parser skips the other fields.
MINIMAL_ITEM_FIELDS = "etag string"
# Number of hash buckets for bronze names, which bounds the broadcast used to detect same-day duplicates.
DUPLICATE_HASH_BUCKETS = 1 << 22


def with_lineage(files_df: DataFrame) -> DataFrame:
    """Add ``captured_at, date_read, phrase, bronze_name``, which are all null for files that are not captures."""
    is_capture = isnotnull("captured_at")
    return files_df.withColumn(
        "captured_at", names.extract_capture_time("folder", "file_name")
    ).withColumns(
        {
            "date_read": utc_date("captured_at"),
            "phrase": when(is_capture, names.extract_capture_phrase("file_name")),
            "bronze_name": when(is_capture, names.bronze_name("file_name")),
        }
    )


def filter_captures(files_df: DataFrame, *folders: str) -> DataFrame:
    """Return captures, valid or not, with lineage columns, optionally restricted to ``folders``."""
    if folders:
        files_df = files_df.filter(col("folder").isin(*folders))
    return with_lineage(files_df).filter("captured_at IS NOT NULL")


def with_parsed_response(
    files_df: DataFrame, item_fields: str = MINIMAL_ITEM_FIELDS
) -> DataFrame:
    """Add ``header`` (null unless the body is a JSON object) and ``items`` (null unless the body is valid)."""
    # Filters cannot be pushed down through a generator, so they never cause the body to be parsed again.
    return files_df.select("*", inline(array(parse_response("body", item_fields))))


def filter_valid_files(
    files_df: DataFrame, item_fields: str = MINIMAL_ITEM_FIELDS
) -> DataFrame:
    """Return the files that have a valid body, with the parsed ``header`` and ``items``."""
    return with_parsed_response(files_df, item_fields).filter("items IS NOT NULL")


def latest_capture_per_day(captures_df: DataFrame) -> DataFrame:
    """Return the latest capture per kind, phrase and date, based on the timestamp in the file name."""
    return first_per_group(captures_df, ["bronze_name"], [desc("captured_at")])


def split_duplicate_candidates(captures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into unique rows and possible duplicates by kind, phrase and day, without shuffling bodies.

    Detection uses only name hashes, so a hash collision can classify a unique capture as a possible duplicate.
    """
    hashed_df = captures_df.withColumn(
        "slot", pmod(xxhash64("bronze_name"), DUPLICATE_HASH_BUCKETS)
    )
    collisions_df = broadcast(
        hashed_df.groupBy("slot").count().filter("count > 1").select("slot")
    )
    unique_df, candidates_df = (
        hashed_df.join(collisions_df, "slot", how).drop("slot")
        for how in ("left_anti", "left_semi")
    )
    return unique_df, candidates_df


def latest_valid_captures(
    captures_df: DataFrame, item_fields: str = MINIMAL_ITEM_FIELDS
) -> DataFrame:
    """Return the latest valid capture per kind, phrase and date, shuffling only the bodies of possible duplicates."""
    unique_df, candidates_df = split_duplicate_candidates(captures_df)
    return filter_valid_files(unique_df, item_fields).unionByName(
        latest_capture_per_day(filter_valid_files(candidates_df, item_fields))
    )
