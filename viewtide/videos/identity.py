"""The video key and per-video aggregations. A video ID and channel ID identify a video across readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# The higher-cardinality column comes first, which makes sorting by the key cheap.
VIDEO_KEY = ("video_id", "channel_id")


def aggregate_per_video(videos: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per video. Grouping by the video key avoids skew from large channels."""
    return videos.groupBy(*VIDEO_KEY).agg(*aggregates)


def first_published() -> Column:
    """Return an aggregate expression for the earliest publish time across a video's readings."""
    return F.min("published_at").alias("published_at")


def max_over_readings(column: str) -> Column:
    """Return an aggregate expression for the maximum non-null value of ``column`` across a video's readings."""
    return F.max(column).alias(column)


def videos_with_publish_time(videos: DataFrame) -> DataFrame:
    """Return each video's earliest ``published_at``, excluding videos with no publish time."""
    return aggregate_per_video(
        videos.filter(col("published_at").isNotNull()), first_published()
    )
