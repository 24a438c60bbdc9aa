-- One row per video with its earliest time and the greatest of each figure.
SELECT channel_id, video_id, min(published_at) AS published_at, timezone('UTC', min(published_at)) AS published_utc,
       max(category_id) AS category_id, max(view_count) AS view_count,
       max(like_count) AS like_count, max(comment_count) AS comment_count
FROM video_history
GROUP BY channel_id, video_id
