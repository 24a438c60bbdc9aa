-- Channel items as silver rows, with their new fields and whether their file wins its day.
-- uses: typed_items
SELECT item ->> '$.id' AS channel_id,
       CASE WHEN json_type(item, '$.statistics.hiddenSubscriberCount') = 'BOOLEAN'
            THEN (item ->> '$.statistics.hiddenSubscriberCount') = 'true' END AS hidden_subscriber_count,
       counts['statistics.subscriberCount'] AS subscriber_count,
       counts['statistics.videoCount'] AS video_count,
       counts['statistics.viewCount'] AS view_count,
       from_json(item -> '$.topicDetails.topicCategories', '["VARCHAR"]') AS topic_categories,
       from_json(item -> '$.topicDetails.topicIds', '["VARCHAR"]') AS topic_ids,
       from_json(item -> '$.contentDetails.relatedPlaylists', '{"likes": "VARCHAR", "uploads": "VARCHAR"}')
           AS related_playlists,
       date_read, wins_day, new_fields
FROM typed_items
WHERE folder = 'channels'
