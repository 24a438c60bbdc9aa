-- Video items as silver rows, with their new fields, their audio language and whether their file wins its day.
-- uses: typed_items
SELECT item ->> '$.id' AS video_id,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.channelTitle' AS channel_title,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.localized.description' AS description,
       from_json(item -> '$.snippet.tags', '["VARCHAR"]') AS tags,
       counts['snippet.categoryId'] AS category_id,
       item ->> '$.snippet.liveBroadcastContent' AS live_broadcast_content,
       times['snippet.publishedAt'] AS published_at,
       item ->> '$.snippet.thumbnails.medium.url' AS thumbnail_url,
       item ->> '$.contentDetails.duration' AS duration,
       counts['statistics.viewCount'] AS view_count,
       counts['statistics.likeCount'] AS like_count,
       counts['statistics.commentCount'] AS comment_count,
       date_read,
       item ->> '$.snippet.defaultAudioLanguage' AS default_audio_language,
       wins_day, new_fields
FROM typed_items
WHERE folder = 'videos'
