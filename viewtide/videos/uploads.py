"""Upload timing and frequency per channel. Unlike in the gold tables, each video is counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    floor,
    lag,
    lead,
    month,
    row_number,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    weekofyear,
    year,
)

from viewtide.channels.series import filled_series
from viewtide.functions.measures import latest_non_null
from viewtide.functions.utc import MICROS_PER_DAY, iso_year, utc_date, week_start
from viewtide.operators.joins import splittable_join
from viewtide.operators.medians import grouped_median
from viewtide.operators.ranking import top_per_group
from viewtide.operators.sequences import consecutive_gaps, run_key
from viewtide.session import materialize
from viewtide.sources.tables import read_table
from viewtide.videos.identity import (
    videos_with_publish_time,
    first_published,
    aggregate_per_video,
)

RECENT_UPLOADS = 200
LIFT_DAYS = 7

# Sort each channel's uploads in hourly buckets, so that a very large channel spreads across many tasks.
SORT_SPAN_MICROS = MICROS_PER_DAY // 24


def recent_uploads(
    videos: DataFrame, search: DataFrame, limit: int = RECENT_UPLOADS
) -> DataFrame:
    """Return the ``limit`` newest videos of each channel in the search results; null publish times sort last."""
    video_metadata = aggregate_per_video(
        videos, first_published(), latest_non_null("title")
    )
    newest_first = [desc_nulls_last("published_at"), "video_id"]
    recent = top_per_group(
        video_metadata, ["channel_id"], newest_first, limit, "recency_rank"
    )
    return recent.join(search.select("channel_id").distinct(), "channel_id").select(
        "channel_id", "recency_rank", "video_id", "published_at", "title"
    )


def videos_per_month(videos: DataFrame) -> DataFrame:
    """Count videos per channel and publish month, with a running total per channel."""
    publish_date = utc_date("published_at")
    running_total_window = Window.partitionBy("channel_id").orderBy(
        "year_published", "month_published"
    )
    return (
        videos_with_publish_time(videos)
        .groupBy(
            "channel_id",
            year(publish_date).alias("year_published"),
            month(publish_date).alias("month_published"),
        )
        .agg(count("*").alias("videos"))
        .withColumn("videos_to_date", F.sum("videos").over(running_total_window))
    )


def videos_per_iso_week(videos: DataFrame) -> DataFrame:
    """Count videos per channel and ISO week, with the streak of consecutive upload weeks ending in that week."""
    weekly_counts = (
        videos_with_publish_time(videos)
        .groupBy("channel_id", week_start(utc_date("published_at")).alias("week_start"))
        .agg(count("*").alias("videos"))
        .withColumn(
            "streak", run_key(["channel_id"], floor(unix_date("week_start") / 7))
        )
    )
    return weekly_counts.select(
        "channel_id",
        iso_year("week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "week_start",
        "videos",
        row_number()
        .over(Window.partitionBy("channel_id", "streak").orderBy("week_start"))
        .alias("streak_weeks"),
    )


def cadence(videos: DataFrame) -> DataFrame:
    """Compute each channel's mean, median and longest gap between consecutive uploads, in days."""
    upload_times = materialize(
        videos_with_publish_time(videos).select(
            "channel_id", unix_micros("published_at").alias("micros")
        )
    )
    gaps = materialize(
        consecutive_gaps(upload_times, ["channel_id"], "micros", span=SORT_SPAN_MICROS)
    )
    channel_stats = upload_times.groupBy("channel_id").agg(
        count("*").alias("videos"),
        F.min("micros").alias("first"),
        F.max("micros").alias("last"),
    )
    return (
        channel_stats.join(
            grouped_median(gaps, ["channel_id"], "gap", "median"), "channel_id", "left"
        )
        .join(
            gaps.groupBy("channel_id").agg(F.max("gap").alias("longest")),
            "channel_id",
            "left",
        )
        .select(
            "channel_id",
            "videos",
            timestamp_micros("first").alias("first_upload"),
            timestamp_micros("last").alias("last_upload"),
            (
                try_divide(col("last") - col("first"), col("videos") - 1)
                / MICROS_PER_DAY
            ).alias("mean_gap_days"),
            (col("median") / MICROS_PER_DAY).alias("median_gap_days"),
            (col("longest") / MICROS_PER_DAY).alias("longest_gap_days"),
        )
    )


def view_lift(
    videos: DataFrame, channels: DataFrame, days: int = LIFT_DAYS
) -> DataFrame:
    """Compare channel view gains in the ``days`` days starting on each video's publish date with the preceding period.

    Daily views are forward-filled from the latest snapshot on or before each day. Precomputing them per
    channel and day replaces three as-of lookups per video with one equi-join. Videos are dropped unless
    the snapshots cover both periods.
    """
    daily_window = Window.partitionBy("channel_id").orderBy("calendar_date")
    previous_day_views = lag("views_carried").over(daily_window)
    gains = filled_series(channels).select(
        "channel_id",
        col("calendar_date").alias("publish_date"),
        (previous_day_views - lag("views_carried", days + 1).over(daily_window)).alias(
            "gain_before"
        ),
        (lead("views_carried", days - 1).over(daily_window) - previous_day_views).alias(
            "gain_after"
        ),
    )
    uploads = videos_with_publish_time(videos).select(
        "channel_id", "video_id", utc_date("published_at").alias("publish_date")
    )
    return splittable_join(
        uploads, gains.dropna(), ["channel_id", "publish_date"]
    ).withColumn("lift", col("gain_after") - col("gain_before"))


def last_n_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 uploads of each channel in the search history."""
    return recent_uploads(
        read_table(spark, data_dir, "video_history"),
        read_table(spark, data_dir, "search_history"),
    )


def uploads_month_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct uploads per channel and month."""
    return videos_per_month(read_table(spark, data_dir, "video_history"))


def uploads_isoweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct uploads per channel and ISO week, so that weeks are not split at year boundaries."""
    return videos_per_iso_week(read_table(spark, data_dir, "video_history"))


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload interval statistics for each channel."""
    return cadence(read_table(spark, data_dir, "video_history"))


def upload_view_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a channel's view gain in the week after each upload with the week before."""
    return view_lift(
        read_table(spark, data_dir, "video_history"),
        read_table(spark, data_dir, "channel_history"),
    )
