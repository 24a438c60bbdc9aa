"""Explicit schemas, defined as DDL strings.

Schemas are never inferred, so added or missing fields in a capture cannot change a column
type or require an extra pass over the data.
"""

KINDS = ("search", "channels", "videos")

# Top-level fields of an API response, excluding the ``items`` array.
HEADER_FIELDS = {
    "kind": "string",
    "etag": "string",
    "nextPageToken": "string",
    "regionCode": "string",
    "pageInfo": "struct<totalResults string, resultsPerPage string>",
}

# Fields parsed from each element of ``items``. Counts and timestamps arrive as strings.
ITEM_SCHEMAS = {
    "search": """
        etag string,
        snippet struct<
            channelId string, channelTitle string, description string,
            liveBroadcastContent string, publishTime string, publishedAt string,
            thumbnails struct<`default` struct<url string>>>
    """,
    "channels": """
        etag string, id string,
        contentDetails struct<relatedPlaylists struct<likes string, uploads string>>,
        statistics struct<
            viewCount string, subscriberCount string, hiddenSubscriberCount boolean,
            videoCount string>,
        topicDetails struct<topicIds array<string>, topicCategories array<string>>
    """,
    "videos": """
        etag string, id string,
        snippet struct<
            channelId string, channelTitle string, title string, tags array<string>,
            categoryId string, liveBroadcastContent string, publishedAt string,
            localized struct<description string>, thumbnails struct<medium struct<url string>>>,
        contentDetails struct<duration string>,
        statistics struct<viewCount string, likeCount string, commentCount string>
    """,
}

SILVER_SCHEMAS = {
    "search": """
        channel_id string, channel_title string, description string,
        live_broadcast_content string, publish_time timestamp, published_at timestamp,
        thumbnail_url string, date_read date
    """,
    "channels": """
        channel_id string, hidden_subscriber_count boolean, subscriber_count bigint,
        video_count bigint, view_count bigint, topic_categories array<string>,
        topic_ids array<string>, related_playlists struct<likes string, uploads string>,
        date_read date
    """,
    "videos": """
        video_id string, channel_id string, channel_title string, title string,
        description string, tags array<string>, category_id bigint,
        live_broadcast_content string, published_at timestamp, thumbnail_url string,
        duration string, view_count bigint, like_count bigint, comment_count bigint,
        date_read date
    """,
}

GOLD_SCHEMAS = {
    "pop_channels": """
        channel_title string, channel_id string, video_count bigint, view_count bigint,
        view_count_per_video double, subscriber_count bigint, description string,
        thumbnail_url string
    """,
    "growing_channels": """
        channel_title string, channel_id string, daily_views_grow double, description string,
        thumbnail_url string
    """,
    "uploads_month": "channel_id string, channel_title string, year_published int, month_published int, videos bigint",
    "uploads_week": "channel_id string, channel_title string, year_published int, week_published int, videos bigint",
}

# Maps each kind to the input table that holds its silver rows from earlier runs.
HISTORY_TABLES = {
    "search": "search_history",
    "channels": "channel_history",
    "videos": "video_history",
}

INPUT_SCHEMAS = {
    "landing_files": "file_name string, folder string, landed_at timestamp, body string",
    "watermarks": "folder string, watermark string",
    "playlist_items": """
        item_id string, playlist_id string,
        content_details struct<video_id string, video_published_at string>, date_read date
    """,
    **{table: SILVER_SCHEMAS[kind] for kind, table in HISTORY_TABLES.items()},
}
