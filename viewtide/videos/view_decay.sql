-- uses: distinct_videos
WITH steps AS (
    SELECT channel_id, video_id, date_read,
           max(view_count) - lag(max(view_count)) OVER dates AS gained, date_read - lag(date_read) OVER dates AS elapsed
    FROM video_history
    WHERE view_count IS NOT NULL
    GROUP BY channel_id, video_id, date_read
    WINDOW dates AS (PARTITION BY channel_id, video_id ORDER BY date_read)
)
SELECT category_id, (2 ** floor(log2(date_read - published_utc::DATE)))::INTEGER AS age_days_from,
       count(DISTINCT (channel_id, video_id)) AS videos, sum(gained) / sum(elapsed) AS daily_views_grow
FROM steps JOIN distinct_videos USING (channel_id, video_id)
WHERE elapsed IS NOT NULL AND date_read > published_utc::DATE
GROUP BY ALL
