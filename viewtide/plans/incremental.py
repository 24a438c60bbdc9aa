"""Incremental table updates that merge in each new batch instead of rescanning the full history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from viewtide.operators.latest import max_row_per_key
from viewtide.plans.aggregates import UPLOAD_COLUMNS, build_monthly_uploads, sum_uploads
from viewtide.plans.flatten import flatten_landing_folder
from viewtide.session import materialize, new_scratch_path
from viewtide.sources.dated_table import distinct_dates, read_on
from viewtide.sources.keyed_table import KeyedTable
from viewtide.sources.tables import read_table

# Readings are compared by these columns, in this order. The greatest is treated as the latest.
COUNTER_COLUMNS = ("date_read", "view_count", "subscriber_count", "video_count")
MONTH_KEYS = ("channel_id", "channel_title", "year_published", "month_published")
REFRESH_WINDOW_DAYS = 3


def newest_counters(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each channel, even if its counters are null."""
    return max_row_per_key(
        readings.filter(col("channel_id").isNotNull()), ["channel_id"], COUNTER_COLUMNS
    )


def upsert_counters(target: KeyedTable, readings: DataFrame) -> None:
    """Upsert readings into a table that merges rows with ``newest_counters``. Idempotent and order-independent."""
    target.upsert(readings.select("channel_id", *COUNTER_COLUMNS))


def counter_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of ``after`` with an ``outcome`` of inserted, updated or unchanged relative to ``before``."""
    previous = before.select("channel_id", struct(*COUNTER_COLUMNS).alias("old"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*COUNTER_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "channel_id", "left").select(
        "channel_id", *COUNTER_COLUMNS, outcome.alias("outcome")
    )


def add_monthly_counts(
    target: KeyedTable, new_readings: DataFrame, end_date: date
) -> bool:
    """Add the monthly counts of new video readings to a table that merges rows with ``sum_uploads``.

    ``new_readings`` must be dated after the previous batch and no later than ``end_date``. Summing counts is not
    idempotent, so if the table has already reached ``end_date``, the batch is skipped and ``False`` is returned.
    """
    return target.upsert(
        build_monthly_uploads(new_readings), batch=end_date.toordinal()
    )


def channel_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each channel's current counters, upsert the readings from landing, and report the changes."""
    target = KeyedTable(
        spark, new_scratch_path(spark, "channel_current"), newest_counters
    )
    upsert_counters(target, read_table(spark, data_dir, "channel_history"))
    before = target.read()
    upsert_counters(
        target,
        flatten_landing_folder(
            read_table(spark, data_dir, "landing_files"), "channels"
        ),
    )
    return counter_changes(before, target.read())


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly counts excluding the last three days, then merge in those days one at a time.

    The last day is replayed to simulate a retry and must be counted only once.
    """
    videos = read_table(spark, data_dir, "video_history")
    dates = distinct_dates(videos)
    initial_dates = dates[:-REFRESH_WINDOW_DAYS]
    new_dates = dates[-REFRESH_WINDOW_DAYS:]
    # The history might not be partitioned by date, so materialize the rows for the new dates in a single scan.
    new_readings = materialize(
        videos.filter(read_on(new_dates)).select("date_read", *UPLOAD_COLUMNS)
    )

    target = KeyedTable(spark, new_scratch_path(spark, "monthly_counts"), sum_uploads)
    add_monthly_counts(
        target, videos.filter(~read_on(new_dates)), max(initial_dates, default=date.min)
    )
    before = target.read().withColumnRenamed("videos", "videos_before")
    for batch_date in new_dates + new_dates[-1:]:
        add_monthly_counts(
            target, new_readings.filter(read_on([batch_date])), batch_date
        )

    combined = before.unionByName(target.read(), allowMissingColumns=True).fillna(
        0, ["videos_before", "videos"]
    )
    return combined.groupBy(*MONTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("videos_before", "videos"))
    )
