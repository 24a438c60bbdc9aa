"""File-level checks on landing files: naming, validity and arrival time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    unix_seconds,
    when,
)

from viewtide.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR, next_midnight
from viewtide.operators.joins import splittable_join
from viewtide.session import new_scratch_path
from viewtide.sources.captures import (
    filter_captures,
    with_parsed_response,
    with_lineage,
)
from viewtide.sources.tables import read_table
from viewtide.sources.watermarks import EPOCH, WATERMARK_FILE

# The nightly job starts at midnight in this zone.
RUN_TIME_ZONE = "CET"


def lineage(landing: DataFrame) -> DataFrame:
    """Return the metadata parsed from each file name and the capture-to-landing delay in seconds."""
    return with_lineage(landing).select(
        "folder",
        "file_name",
        col("captured_at").isNotNull().alias("is_capture"),
        "phrase",
        "captured_at",
        "date_read",
        "bronze_name",
        (unix_seconds("landed_at") - unix_seconds("captured_at")).alias(
            "delay_seconds"
        ),
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that are not valid captures, each with the first ``reason`` that applies."""
    reason = (
        when(col("captured_at").isNull(), "bad_name")
        .when(col("items").isNotNull(), None)
        .when(col("header").isNotNull(), "no_items")
        .when(col("body").rlike(r"[^ \t\r\n]"), "bad_json")
        .otherwise("empty_body")
    )
    classified = with_parsed_response(with_lineage(files)).select(
        *files.columns, reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def quarantine(landing: DataFrame, path: str) -> DataFrame:
    """Split the landing files into the new tables ``quarantined`` and ``accepted`` under ``path``.

    Returns the ``quarantined`` table, read back from storage so that bodies are parsed only once.
    """
    data_files = landing.filter(col("file_name") != WATERMARK_FILE)
    rejected = find_rejected_files(data_files)
    rejected.write.parquet(f"{path}/quarantined")
    quarantined = landing.sparkSession.read.schema(rejected.schema).parquet(
        f"{path}/quarantined"
    )
    data_files.join(quarantined, ["folder", "file_name"], "left_anti").write.parquet(
        f"{path}/accepted"
    )
    return quarantined


def never_copied(landing: DataFrame, time_zone: str = RUN_TIME_ZONE) -> DataFrame:
    """Return late-arriving captures that landed after their folder's watermark had reached their date.

    Runs do not need to be replayed: the watermark at the start of a run is the maximum date among
    the files seen by earlier runs.
    """
    first_run = next_midnight("landed_at", time_zone).alias("first_run_at")
    captures = filter_captures(landing).select(
        "folder", "file_name", "date_read", first_run
    )
    earlier_runs = (
        Window.partitionBy("folder")
        .orderBy("first_run_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        captures.groupBy("folder", "first_run_at")
        .agg(F.max("date_read").alias("newest"))
        .withColumn(
            "watermark_then", greatest(F.max("newest").over(earlier_runs), lit(EPOCH))
        )
        .drop("newest")
    )
    return splittable_join(captures, runs, ["folder", "first_run_at"]).filter(
        col("date_read") <= col("watermark_then")
    )


def arrival_delays(landing: DataFrame) -> DataFrame:
    """Count captures, valid or not, by capture-to-landing delay for each folder and date.

    The four buckets add up to ``captures``. An ``early`` capture indicates clock skew or an incorrect file name.
    """
    delay = unix_seconds("landed_at") - unix_seconds("captured_at")
    return (
        filter_captures(landing)
        .groupBy("folder", "date_read")
        .agg(
            count("*").alias("captures"),
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, SECONDS_PER_HOUR)).alias("within_hour"),
            count_if(delay.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY)).alias(
                "within_day"
            ),
            count_if(delay > SECONDS_PER_DAY).alias("later"),
            F.max(delay).alias("longest_seconds"),
        )
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrase, capture time and bronze name of every landing file."""
    return lineage(read_table(spark, data_dir, "landing_files"))


def quarantine_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landing files that downstream jobs cannot use, and list them with the reason."""
    quarantined = quarantine(
        read_table(spark, data_dir, "landing_files"),
        new_scratch_path(spark, "quarantine"),
    )
    body_bytes = coalesce(octet_length("body"), lit(0)).cast("bigint")
    return quarantined.select(
        "folder", "file_name", "landed_at", "reason", body_bytes.alias("body_bytes")
    )


def missed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captures that nightly runs would skip because they landed too late."""
    return never_copied(read_table(spark, data_dir, "landing_files"))


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily landing latency, which determines the lookback window a backfill needs."""
    return arrival_delays(read_table(spark, data_dir, "landing_files"))
