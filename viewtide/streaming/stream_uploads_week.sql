SELECT channel_id, date_trunc('week', timezone('UTC', published_at))::DATE AS week_start,
       count(DISTINCT video_id) AS videos, min(published_at) AS first_upload, max(published_at) AS last_upload
FROM video_history
WHERE published_at IS NOT NULL
GROUP BY ALL
