SELECT channel_id, video_id, min(date_read) AS first_seen, max(date_read) AS last_seen
FROM video_history
WHERE channel_id IN (SELECT channel_id FROM search_history) AND channel_id IN (SELECT channel_id FROM channel_history)
GROUP BY ALL
