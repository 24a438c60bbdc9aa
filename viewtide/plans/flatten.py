"""Flatten the nested items of parsed captures into typed silver rows.

Each item produces one row, in both batch and streaming queries. Missing or unparseable values become null.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, zip_with

from viewtide.functions.parsing import parse_count, parse_timestamp
from viewtide.plans.new_fields import field_column, parse_extensible_items
from viewtide.schemas import ITEM_SCHEMAS
from viewtide.sources.captures import filter_captures, filter_valid_files
from viewtide.sources.tables import read_table


def _search_columns() -> dict[str, Column]:
    """Return the column expressions for a channel profile from a search result."""
    return dict(
        channel_id=col("snippet.channelId"),
        channel_title=col("snippet.channelTitle"),
        description=col("snippet.description"),
        live_broadcast_content=col("snippet.liveBroadcastContent"),
        publish_time=parse_timestamp("snippet.publishTime"),
        published_at=parse_timestamp("snippet.publishedAt"),
        thumbnail_url=col("snippet.thumbnails.default.url"),
    )


def _channel_columns() -> dict[str, Column]:
    """Return the column expressions for a reading of a channel's lifetime counters."""
    return dict(
        channel_id=col("id"),
        hidden_subscriber_count=col("statistics.hiddenSubscriberCount"),
        subscriber_count=parse_count("statistics.subscriberCount"),
        video_count=parse_count("statistics.videoCount"),
        view_count=parse_count("statistics.viewCount"),
        topic_categories=col("topicDetails.topicCategories"),
        topic_ids=col("topicDetails.topicIds"),
        related_playlists=col("contentDetails.relatedPlaylists"),
    )


def _video_columns() -> dict[str, Column]:
    """Return the column expressions for a video reading."""
    return dict(
        video_id=col("id"),
        channel_id=col("snippet.channelId"),
        channel_title=col("snippet.channelTitle"),
        title=col("snippet.title"),
        description=col("snippet.localized.description"),
        tags=col("snippet.tags"),
        category_id=parse_count("snippet.categoryId"),
        live_broadcast_content=col("snippet.liveBroadcastContent"),
        published_at=parse_timestamp("snippet.publishedAt"),
        thumbnail_url=col("snippet.thumbnails.medium.url"),
        duration=col("contentDetails.duration"),
        view_count=parse_count("statistics.viewCount"),
        like_count=parse_count("statistics.likeCount"),
        comment_count=parse_count("statistics.commentCount"),
    )


_COLUMN_BUILDERS = {
    "search": _search_columns,
    "channels": _channel_columns,
    "videos": _video_columns,
}


def flatten_items(
    responses: DataFrame, kind: str, new_fields: Collection[str] = ()
) -> DataFrame:
    """Flatten parsed ``responses`` (``body, items, date_read``) into silver rows, adding ``new_fields`` as columns."""
    items = col("items")
    if new_fields:
        items = zip_with(
            items,
            parse_extensible_items(kind),
            lambda item, extensible: item.withField("opened", extensible),
        )
    return responses.select("date_read", inline(items)).select(
        *(column.alias(name) for name, column in _COLUMN_BUILDERS[kind]().items()),
        "date_read",
        *(field_column(col("opened"), path) for path in new_fields),
    )


def flatten_files(
    files: DataFrame, kind: str, new_fields: Collection[str] = ()
) -> DataFrame:
    """Parse and flatten all valid ``files`` of one kind. Expects ``body`` and ``date_read`` columns."""
    return flatten_items(
        filter_valid_files(files, ITEM_SCHEMAS[kind]), kind, new_fields
    )


def flatten_landing_folder(landing: DataFrame, kind: str) -> DataFrame:
    """Flatten all valid captures in one landing folder, including repeat captures from the same day."""
    return flatten_files(filter_captures(landing, kind), kind)


def flatten_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item in the valid search captures, without deduplicating or writing output."""
    return flatten_landing_folder(
        read_table(spark, data_dir, "landing_files"), "search"
    )


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item in the valid channel captures, without deduplicating or writing output."""
    return flatten_landing_folder(
        read_table(spark, data_dir, "landing_files"), "channels"
    )


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per item in the valid video captures, without deduplicating or writing output."""
    return flatten_landing_folder(
        read_table(spark, data_dir, "landing_files"), "videos"
    )
