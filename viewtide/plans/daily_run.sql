-- uses: search_items, channel_items, video_items, folder_watermarks
WITH search AS (
    SELECT * FROM search_history
    UNION SELECT * EXCLUDE (wins_day) FROM search_items
    WHERE wins_day AND date_read > (SELECT watermark FROM folder_watermarks WHERE folder = 'search')
),
channels AS (
    SELECT * FROM channel_history
    UNION SELECT * EXCLUDE (wins_day) FROM channel_items
    WHERE wins_day AND date_read > (SELECT watermark FROM folder_watermarks WHERE folder = 'channels')
),
readings AS (
    SELECT * FROM video_history
    UNION SELECT * EXCLUDE (wins_day, default_audio_language) FROM video_items
    WHERE wins_day AND date_read > (SELECT watermark FROM folder_watermarks WHERE folder = 'videos')
),
profiles AS (
    SELECT DISTINCT channel_id, channel_title, description, publish_time, published_at, thumbnail_url FROM search
),
latest AS (
    SELECT DISTINCT channel_id, video_count, view_count, subscriber_count, topic_categories, topic_ids
    FROM channels
    QUALIFY date_read = max(date_read) OVER (PARTITION BY channel_id)
),
growth AS (
    SELECT channel_id,
           (max(view_count) - lag(max(view_count)) OVER dates) / (date_read - lag(date_read) OVER dates) AS grow
    FROM channels
    GROUP BY channel_id, date_read
    WINDOW dates AS (PARTITION BY channel_id ORDER BY date_read)
    QUALIFY lead(date_read) OVER dates IS NULL
),
popular AS (
    SELECT channel_id, count(*) AS pop_rows, max(view_count) AS view_count, max(grow) AS daily_views_grow
    FROM latest JOIN profiles USING (channel_id) JOIN growth USING (channel_id)
    GROUP BY channel_id
),
uploads AS (
    SELECT channel_id,
           count(DISTINCT (channel_title, year(utc), month(utc))) AS month_rows,
           count(DISTINCT (channel_title, year(utc), week(utc))) AS week_rows,
           count(title) AS videos
    FROM (SELECT *, timezone('UTC', published_at) AS utc FROM readings WHERE channel_id IS NOT NULL)
    GROUP BY channel_id
)
SELECT channel_id, coalesce(pop_rows, 0) AS pop_rows, coalesce(month_rows, 0) AS month_rows,
       coalesce(week_rows, 0) AS week_rows, view_count, daily_views_grow, coalesce(videos, 0) AS videos
FROM popular FULL JOIN uploads USING (channel_id)
