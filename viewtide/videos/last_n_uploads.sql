SELECT channel_id,
       row_number() OVER (PARTITION BY channel_id ORDER BY min(published_at) DESC NULLS LAST, video_id)::INTEGER
           AS recency_rank,
       video_id,
       min(published_at) AS published_at,
       first(title ORDER BY date_read DESC, title DESC) FILTER (title IS NOT NULL) AS title
FROM video_history
WHERE channel_id IN (SELECT channel_id FROM search_history)
GROUP BY channel_id, video_id
QUALIFY recency_rank <= 200
