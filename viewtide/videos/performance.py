"""Video performance reports: most viewed, fastest growing, and breakdowns by age, length and publish time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    try_divide,
    weekday,
    when,
)

from viewtide.functions.measures import overflow_safe_sum
from viewtide.functions.parsing import parse_duration_seconds
from viewtide.functions.utc import utc_date, utc_hour
from viewtide.operators.growth import latest_growth, with_growth
from viewtide.operators.joins import splittable_join
from viewtide.operators.latest import max_row_per_key
from viewtide.operators.medians import grouped_median
from viewtide.operators.ranking import top_per_group
from viewtide.session import materialize
from viewtide.sources.tables import read_table
from viewtide.videos.identity import (
    VIDEO_KEY,
    first_published,
    max_over_readings,
    aggregate_per_video,
)

TOP_VIDEOS = 10
TOP_GROWING_VIDEOS = 100
SHORT_MAX_SECONDS = 60
MEDIUM_MAX_SECONDS = 1_200


def most_viewed(videos: DataFrame, limit: int = TOP_VIDEOS) -> DataFrame:
    """Return each channel's top ``limit`` videos by latest view count, with their share of its total video views."""
    readings_with_views = videos.filter(col("view_count").isNotNull())
    latest_readings = max_row_per_key(
        readings_with_views, VIDEO_KEY, ["date_read", "view_count", "title"]
    )
    channel_totals = latest_readings.groupBy("channel_id").agg(
        overflow_safe_sum(col("view_count")).alias("channel_views")
    )
    top_videos = top_per_group(
        latest_readings,
        ["channel_id"],
        [desc("view_count"), "video_id"],
        limit,
        "view_rank",
    )
    view_share = try_divide("view_count", "channel_views").alias("view_share")
    return top_videos.join(channel_totals, "channel_id").select(
        "channel_id", "view_rank", "video_id", "title", "view_count", view_share
    )


def _view_series(
    videos: DataFrame, **column_aggs: Callable[[str], Column]
) -> DataFrame:
    """Return non-null view counts per video and date, with ``column_aggs`` computed over all of a video's readings."""
    video_window = Window.partitionBy(*VIDEO_KEY)
    return (
        videos.groupBy(*VIDEO_KEY, "date_read")
        .agg(
            max_over_readings("view_count"),
            *(agg_fn(column).alias(column) for column, agg_fn in column_aggs.items()),
        )
        .withColumns(
            {
                column: agg_fn(column).over(video_window)
                for column, agg_fn in column_aggs.items()
            }
        )
        .filter("view_count IS NOT NULL")
    )


def gain_by_age(videos: DataFrame) -> DataFrame:
    """Compute the average daily view growth per video, by category and age bucket.

    Growth between two readings is attributed to the video's age at the later one. Each bucket covers
    ``[age_days_from, 2 * age_days_from)``.
    """
    intervals = with_growth(
        _view_series(videos, category_id=F.max, published_at=F.min), VIDEO_KEY
    )
    age_days = datediff("date_read", utc_date("published_at"))
    # Add 0.5 so that floating-point error cannot put log2 of an exact power of two just below an integer.
    age_bucket = F.pow(2, floor(log2(age_days + 0.5))).cast("int")
    views_gained = col("view_count") - col("previous_view_count")
    elapsed_days = datediff("date_read", "previous_date")
    return (
        intervals.filter(isnotnull("previous_date") & (age_days > 0))
        .groupBy("category_id", age_bucket.alias("age_days_from"))
        .agg(
            count_distinct(*VIDEO_KEY).alias("videos"),
            (overflow_safe_sum(views_gained) / F.sum(elapsed_days)).alias(
                "daily_views_grow"
            ),
        )
    )


def fastest_growing(videos: DataFrame, limit: int = TOP_GROWING_VIDEOS) -> DataFrame:
    """Return each category's top ``limit`` videos by daily view growth between their latest two view counts."""
    video_growth = latest_growth(
        _view_series(videos, category_id=F.max), VIDEO_KEY
    ).filter("previous_date IS NOT NULL")
    return top_per_group(
        video_growth,
        ["category_id"],
        [desc("daily_views_grow"), *VIDEO_KEY],
        limit,
        "growth_rank",
    ).select(
        "category_id",
        "growth_rank",
        "channel_id",
        "video_id",
        "date_read",
        "view_count",
        "daily_views_grow",
    )


def engagement(videos: DataFrame) -> DataFrame:
    """Compute views, like rate and comment rate by category and length band, including an ``all`` rollup band."""
    measures = [
        max_over_readings(column)
        for column in ("category_id", "view_count", "like_count", "comment_count")
    ]
    # A video's duration repeats across readings, so deduplicate before parsing it.
    by_duration = videos.groupBy(*VIDEO_KEY, "duration").agg(*measures)
    seconds = col("seconds")
    length_band = (
        when(seconds > MEDIUM_MAX_SECONDS, "long")
        .when(seconds > SHORT_MAX_SECONDS, "medium")
        .when(seconds > 0, "short")
        .otherwise("unknown")
    )

    def compute_rate_per_view(column: str) -> Column:
        both_not_null = col(column).isNotNull() & col("view_count").isNotNull()
        return try_divide(
            overflow_safe_sum(when(both_not_null, col(column))),
            overflow_safe_sum(when(both_not_null, col("view_count"))),
        )

    return (
        aggregate_per_video(
            by_duration,
            *measures,
            F.max(parse_duration_seconds("duration")).alias("seconds"),
        )
        .withColumn("length_band", explode(array(length_band, lit("all"))))
        .groupBy("category_id", "length_band")
        .agg(
            count("*").alias("videos"),
            coalesce(F.sum("view_count"), lit(0)).alias("views"),
            compute_rate_per_view("like_count").alias("like_rate"),
            compute_rate_per_view("comment_count").alias("comment_rate"),
        )
    )


def publish_slots(videos: DataFrame) -> DataFrame:
    """Compute the median ratio of video views to the channel median, by UTC publish weekday and hour."""
    slot_key = ["weekday_no", "hour_no"]
    video_slots = materialize(
        aggregate_per_video(videos, first_published(), max_over_readings("view_count"))
        .dropna(subset=["published_at", "view_count"])
        .select(
            (weekday(utc_date("published_at")) + 1).alias("weekday_no"),
            utc_hour("published_at").alias("hour_no"),
            "channel_id",
            "view_count",
        )
    )
    channel_medians = grouped_median(video_slots, ["channel_id"], "view_count", "norm")
    ratio_to_median = try_divide("view_count", "norm").alias("relative")
    relative_views = materialize(
        splittable_join(video_slots, channel_medians, ["channel_id"]).select(
            *slot_key, ratio_to_median
        )
    )
    slot_counts = video_slots.groupBy(*slot_key).agg(
        count("*").alias("videos"), count_distinct("channel_id").alias("channels")
    )
    return slot_counts.join(
        grouped_median(relative_views, slot_key, "relative", "median_relative_views"),
        slot_key,
        "left",
    )


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 10 most viewed videos."""
    return most_viewed(read_table(spark, data_dir, "video_history"))


def growing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest growing videos in each category."""
    return fastest_growing(read_table(spark, data_dir, "video_history"))


def view_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how daily views decay with video age in each category."""
    return gain_by_age(read_table(spark, data_dir, "video_history"))


def engagement_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views, likes and comments across categories and video lengths."""
    return engagement(read_table(spark, data_dir, "video_history"))


def publish_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upload counts and views relative to the channel median, by publish time."""
    return publish_slots(read_table(spark, data_dir, "video_history"))
