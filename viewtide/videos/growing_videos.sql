-- uses: distinct_videos
WITH growth AS (
    SELECT channel_id, video_id, date_read, max(view_count) AS view_count,
           (max(view_count) - lag(max(view_count)) OVER dates) / (date_read - lag(date_read) OVER dates)
               AS daily_views_grow
    FROM video_history
    WHERE view_count IS NOT NULL
    GROUP BY channel_id, video_id, date_read
    WINDOW dates AS (PARTITION BY channel_id, video_id ORDER BY date_read)
    QUALIFY lead(date_read) OVER dates IS NULL AND daily_views_grow IS NOT NULL
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY daily_views_grow DESC, video_id, channel_id)::INTEGER
           AS growth_rank,
       growth.*
FROM growth JOIN distinct_videos USING (channel_id, video_id)
QUALIFY growth_rank <= 100
