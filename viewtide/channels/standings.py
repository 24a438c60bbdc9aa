"""Current channel metrics: latest snapshots, rankings, topic totals and scorecards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    date_sub,
    datediff,
    explode,
    min_by,
    struct,
    try_divide,
    when,
)

from viewtide.channels.profiles import get_current_titles
from viewtide.functions.utc import utc_date
from viewtide.operators.growth import latest_growth
from viewtide.operators.latest import last_date_read, rows_on_latest_date
from viewtide.operators.ranking import competition_rank
from viewtide.session import materialize
from viewtide.sources.tables import read_history, read_table
from viewtide.videos.identity import first_published, aggregate_per_video

COUNT_COLUMNS = ("view_count", "subscriber_count", "video_count")
RANK_LOOKBACK_DAYS = 7
RECENT_UPLOAD_DAYS = 30


def get_daily_counters(channels: DataFrame) -> DataFrame:
    """Return one row per channel and date with the maximum of each counter."""
    return channels.groupBy("channel_id", "date_read").agg(
        *(F.max(column).alias(column) for column in COUNT_COLUMNS)
    )


def get_latest_counters(channels: DataFrame) -> DataFrame:
    """Return one row per channel with the maximum of each counter on that channel's latest date."""
    return get_daily_counters(rows_on_latest_date(channels, ["channel_id"])).drop(
        "date_read"
    )


def latest_readings(channels: DataFrame) -> DataFrame:
    """Return all snapshots on each channel's latest date, and how many days that lags the table's latest date."""
    return rows_on_latest_date(channels, ["channel_id"]).select(
        "channel_id",
        "date_read",
        "hidden_subscriber_count",
        "subscriber_count",
        "video_count",
        "view_count",
        col("related_playlists.uploads").alias("uploads_playlist"),
        datediff(last_date_read(channels), "date_read").alias("days_stale"),
    )


def leaderboard(
    channels: DataFrame, lookback_days: int = RANK_LOOKBACK_DAYS
) -> DataFrame:
    """Rank every channel by views and by subscribers, and include its view rank ``lookback_days`` earlier.

    Ties share a rank and leave gaps. A null count has no rank.
    """
    snapshot = struct("date_read", "view_count", "subscriber_count")
    is_old = col("date_read") <= date_sub(last_date_read(channels), lookback_days)
    latest_counts = materialize(
        channels.withColumn("is_old", is_old)
        .groupBy("channel_id")
        .agg(
            F.max(snapshot).alias("now"),
            F.max(when(col("is_old"), snapshot)).alias("old"),
        )
        .select(
            "channel_id",
            "now.view_count",
            "now.subscriber_count",
            col("old.view_count").alias("old_views"),
        )
    )
    # Unpivot the three measures to rank them in one grouped operation, then pivot back to columns.
    rank_names = {
        "view_count": "view_rank",
        "subscriber_count": "subscriber_rank",
        "old_views": "view_rank_before",
    }
    unpivoted = latest_counts.unpivot(
        "channel_id", list(rank_names), "measure", "value"
    )
    ranked = competition_rank(unpivoted, ["measure"], "value", "rank")

    def pivot_measure(measure: str, column: str) -> Column:
        return F.max(when(col("measure") == measure, col(column)))

    return (
        ranked.groupBy("channel_id")
        .agg(
            *(
                pivot_measure(measure, "value").alias(measure)
                for measure in ("view_count", "subscriber_count")
            ),
            *(
                pivot_measure(measure, "rank").alias(name)
                for measure, name in rank_names.items()
            ),
        )
        .withColumn("places_gained", col("view_rank_before") - col("view_rank"))
    )


def topic_totals(channels: DataFrame) -> DataFrame:
    """Aggregate channels, subscribers and views per topic as of each channel's latest date, with the top channel.

    A channel counts fully in each of its topics, and in the null topic if it has none.
    """
    latest = rows_on_latest_date(channels, ["channel_id"])
    channel_stats = latest.groupBy("channel_id").agg(
        F.max("subscriber_count").alias("subscribers"),
        F.max("view_count").alias("views"),
    )
    topics = (
        latest.select("channel_id", explode("topic_categories").alias("topic"))
        .dropna()
        .distinct()
    )
    # Bitwise NOT reverses the sort order of views and, unlike negation, cannot overflow.
    most_views_then_id = struct(bitwise_not("views"), "channel_id")
    return (
        channel_stats.fillna(0)
        .join(topics, "channel_id", "left")
        .groupBy("topic")
        .agg(
            count("*").alias("channels"),
            F.sum("subscribers").alias("subscribers"),
            F.sum("views").alias("views"),
            min_by("channel_id", most_views_then_id).alias("top_channel_id"),
            try_divide(F.max("views"), F.sum("views")).alias("top_share"),
        )
    )


def scorecard(search: DataFrame, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Return one row per channel in ``channels`` with its current title, counters, growth and recent uploads."""
    latest_stats = latest_growth(get_daily_counters(channels), ["channel_id"])
    daily_uploads = (
        aggregate_per_video(videos, first_published())
        .groupBy("channel_id", utc_date("published_at").alias("day"))
        .agg(count("*").alias("videos"), F.max("published_at").alias("last_upload"))
    )
    is_recent = datediff("date_read", "day").between(0, RECENT_UPLOAD_DAYS - 1)
    stat_columns = ("date_read", *COUNT_COLUMNS, "daily_views_grow")
    return (
        latest_stats.join(daily_uploads, "channel_id", "left")
        .groupBy("channel_id", *stat_columns)
        .agg(
            F.sum("videos").alias("videos_seen"),
            F.max("last_upload").alias("last_upload"),
            F.sum(when(is_recent, col("videos"))).alias("uploads_30d"),
        )
        .fillna(0, ["videos_seen", "uploads_30d"])
        .join(get_current_titles(search), "channel_id", "left")
        .select(
            "channel_id",
            "channel_title",
            *stat_columns,
            "videos_seen",
            "last_upload",
            "uploads_30d",
        )
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest snapshots, including ties, and their staleness in days."""
    return latest_readings(read_table(spark, data_dir, "channel_history"))


def channel_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by views and by subscribers, with the week-over-week change in view rank."""
    return leaderboard(read_table(spark, data_dir, "channel_history"))


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and the most viewed channel for each topic."""
    return topic_totals(read_table(spark, data_dir, "channel_history"))


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per channel, without the duplicates that profile joins cause in the gold tables."""
    return scorecard(**read_history(spark, data_dir))
