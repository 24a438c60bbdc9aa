SELECT channel_id, channel_title,
       year(timezone('UTC', published_at))::INTEGER AS year_published,
       week(timezone('UTC', published_at))::INTEGER AS week_published,
       count(title) AS videos
FROM video_history
GROUP BY ALL
