"""Prediction of a video's views from its channel and age.

A ridge regression on ``ln(1 + views)`` is trained on settled videos and scores the new ones. A scored
video's own counts are never used in the features.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewtide.functions.utc import utc_date
from viewtide.models.split import is_settled
from viewtide.operators.joins import splittable_join
from viewtide.session import materialize
from viewtide.sources.tables import read_table
from viewtide.videos.identity import first_published, aggregate_per_video

RIDGE_PENALTY = 1e-3
_MAX_LOG_VIEWS = math.log(2**63)


def _summarise_videos(videos: DataFrame) -> DataFrame:
    """Summarise the first and last readings of each video that has a publish time and a valid view count."""
    valid_views = when(col("view_count") >= 0, col("view_count"))
    video_stats = aggregate_per_video(
        videos,
        first_published(),
        F.min(valid_views).alias("first_views"),
        F.max(valid_views).alias("actual_views"),
        F.min("date_read").alias("first_read"),
        F.max("date_read").alias("last_read"),
    )
    return video_stats.dropna(subset=["published_at", "actual_views"]).withColumn(
        "settled", is_settled(videos)
    )


def _summarise_channels(train_df: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's training video count, their summed log views, and its log ``lifetime`` views per video."""
    peer_stats = train_df.groupBy("channel_id").agg(
        count("*").alias("peers"), F.sum(log1p("actual_views")).alias("peer_log_views")
    )
    mean_views = try_divide(F.max("view_count"), F.max("video_count"))
    lifetime_stats = channels.groupBy("channel_id").agg(
        when(mean_views > 0, log1p(mean_views)).alias("lifetime")
    )
    return peer_stats.join(lifetime_stats, "channel_id", "full")


def _build_features(
    peer_count: Column, peer_log_views: Column, date_col: str
) -> Column:
    """Build the feature vector from the channel's other videos, its lifetime counters and the video's age."""
    weight = zeroifnull(peer_count / (peer_count + 1))
    peer_mean = zeroifnull(try_divide(peer_log_views, peer_count))
    lifetime = zeroifnull("lifetime")
    has_lifetime = col("lifetime").isNotNull().cast("double")
    age = greatest(datediff(date_col, utc_date("published_at")), lit(0))
    channel_features = (
        weight,
        weight * peer_mean,
        (1 - weight) * lifetime,
        (1 - weight) * has_lifetime,
        lifetime,
        has_lifetime,
    )
    return array_to_vector(
        array(*channel_features, log1p(age), 1 / sqrt(1 + age), 1 / (1 + age))
    ).alias("features")


def expected_views(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return actual and predicted views for each new video. Predictions are 0 if there is no training data."""
    video_stats = materialize(_summarise_videos(videos))
    channel_stats = _summarise_channels(video_stats.filter("settled"), channels)
    enriched = materialize(
        splittable_join(video_stats, channel_stats, ["channel_id"], "left")
    )
    train_df = enriched.filter("settled")
    new_df = enriched.filter(~col("settled"))
    base_cols = ("channel_id", "video_id", "actual_views")
    if train_df.isEmpty():
        return new_df.select(*base_cols, lit(0.0).alias("predicted_views"))

    # Each settled video yields two training examples: its first and last readings. The first covers the low
    # ages seen at scoring time. Peer statistics are leave-one-out, so they exclude the video itself.
    examples = array(
        *(
            struct(col(date_col).alias("read_on"), log1p(views_col).alias("label"))
            for date_col, views_col in (
                ("first_read", "first_views"),
                ("last_read", "actual_views"),
            )
        )
    )
    train_features = _build_features(
        col("peers") - 1, col("peer_log_views") - log1p("actual_views"), "read_on"
    )
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        train_df.select("*", inline(examples)).select(train_features, "label")
    )
    scored = model.transform(
        new_df.select(
            *base_cols,
            _build_features(col("peers"), col("peer_log_views"), "last_read")
        )
    )
    log_views = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VIEWS))
    return scored.select(*base_cols, expm1(log_views).alias("predicted_views"))


def predict_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual views for each new upload."""
    return expected_views(
        read_table(spark, data_dir, "video_history"),
        read_table(spark, data_dir, "channel_history"),
    )
