-- Search items as silver rows, with their new fields and whether their file wins its day.
-- uses: typed_items
SELECT item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.channelTitle' AS channel_title,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.liveBroadcastContent' AS live_broadcast_content,
       times['snippet.publishTime'] AS publish_time,
       times['snippet.publishedAt'] AS published_at,
       item ->> '$.snippet.thumbnails.default.url' AS thumbnail_url,
       date_read, wins_day, new_fields
FROM typed_items
WHERE folder = 'search'
