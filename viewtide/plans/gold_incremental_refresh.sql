WITH new_days AS (SELECT DISTINCT date_read FROM video_history ORDER BY date_read DESC LIMIT 3)
SELECT channel_id, channel_title,
       year(timezone('UTC', published_at))::INTEGER AS year_published,
       month(timezone('UTC', published_at))::INTEGER AS month_published,
       count(title) FILTER (date_read NOT IN (SELECT date_read FROM new_days)) AS videos_before,
       count(title) AS videos
FROM video_history
GROUP BY ALL
