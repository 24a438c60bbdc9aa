"""Completeness checks for the silver tables: column null rates and uploads that were never captured."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    max_by,
    struct,
    unix_date,
    when,
)

from viewtide.functions.utc import utc_date
from viewtide.operators.unions import union_with_source
from viewtide.sources.tables import read_history, read_table
from viewtide.videos.identity import videos_with_publish_time


def null_rates(search: DataFrame, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute the null rate per kind, date and column, along with the rate over all prior dates.

    This exposes schema drift, since flattening silently turns renamed or retyped fields into nulls.
    """

    def count_nulls_by_column(df: DataFrame) -> DataFrame:
        columns = [column for column in df.columns if column != "date_read"]
        null_count_exprs = (
            count_if(isnull(column)).alias(column) for column in columns
        )
        counts_df = df.groupBy("date_read").agg(
            count("*").alias("row_count"), *null_count_exprs
        )
        return counts_df.unpivot(
            ["date_read", "row_count"], columns, "column_name", "null_count"
        )

    silver_tables = {"search": search, "channels": channels, "videos": videos}
    prior_dates_window = (
        Window.partitionBy("kind", "column_name")
        .orderBy("date_read")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return union_with_source(
        {kind: count_nulls_by_column(df) for kind, df in silver_tables.items()}, "kind"
    ).select(
        "kind",
        "date_read",
        "column_name",
        "row_count",
        "null_count",
        (col("null_count") / col("row_count")).alias("null_share"),
        (
            F.sum("null_count").over(prior_dates_window)
            / F.sum("row_count").over(prior_dates_window)
        ).alias("null_share_before"),
    )


def uploads_against_counter(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Reconcile the change in each channel's reported ``video_count`` with its captured uploads.

    Captured uploads are those published after the first date with a non-null count and on or before the last.
    ``missed_uploads`` is the reported change minus captured uploads, and can be negative if a channel deleted videos.
    """
    # If the first or last date has multiple snapshots, use the highest count.
    first_count = max_by("video_count", struct(-unix_date("date_read"), "video_count"))
    last_count = max_by("video_count", struct("date_read", "video_count"))
    count_deltas_df = (
        channels.filter("video_count IS NOT NULL")
        .groupBy("channel_id")
        .agg(
            F.min("date_read").alias("first_date"),
            F.max("date_read").alias("last_date"),
            (last_count - first_count).alias("counted_uploads"),
        )
    )
    daily_uploads_df = (
        videos_with_publish_time(videos)
        .groupBy("channel_id", utc_date("published_at").alias("day"))
        .count()
    )
    in_date_range = (col("day") > col("first_date")) & (col("day") <= col("last_date"))
    return (
        count_deltas_df.join(daily_uploads_df, "channel_id", "left")
        .groupBy(*count_deltas_df.columns)
        .agg(
            F.sum(when(in_date_range, col("count")).otherwise(0)).alias(
                "captured_uploads"
            )
        )
        .withColumn("missed_uploads", col("counted_uploads") - col("captured_uploads"))
    )


def silver_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily null rate of each silver column, along with its rate over all prior dates."""
    return null_rates(**read_history(spark, data_dir))


def upload_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of uncaptured uploads per channel from its reported ``video_count``."""
    channels = read_table(spark, data_dir, "channel_history")
    return uploads_against_counter(
        channels, read_table(spark, data_dir, "video_history")
    )
