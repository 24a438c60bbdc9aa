-- uses: typed_items
WITH newest AS (
    SELECT item ->> '$.id' AS video_id, item ->> '$.snippet.channelId' AS channel_id,
           counts['statistics.viewCount'] AS view_count,
           from_json(item -> '$.contentDetails.regionRestriction.blocked', '["VARCHAR"]') AS blocked
    FROM typed_items
    WHERE folder = 'videos' AND video_id IS NOT NULL AND channel_id IS NOT NULL
    QUALIFY date_read = max(date_read) OVER (PARTITION BY video_id, channel_id)
),
blocks AS (
    SELECT channel_id, max(view_count) AS view_count,
           unnest(list_distinct(flatten(list(coalesce(blocked, []))))) AS region
    FROM newest
    GROUP BY video_id, channel_id
)
SELECT region, count(*) AS videos, count(DISTINCT channel_id) AS channels, coalesce(sum(view_count), 0)::BIGINT AS views
FROM blocks
GROUP BY region
