-- uses: search_items, channel_items
WITH profiles AS (
    SELECT DISTINCT channel_id, channel_title, description, publish_time, published_at, thumbnail_url
    FROM search_items
    WHERE wins_day
),
growth AS (
    SELECT channel_id,
           (max(view_count) - lag(max(view_count)) OVER dates) / (date_read - lag(date_read) OVER dates)
               AS daily_views_grow
    FROM channel_items
    WHERE wins_day
    GROUP BY channel_id, date_read
    WINDOW dates AS (PARTITION BY channel_id ORDER BY date_read)
    QUALIFY lead(date_read) OVER dates IS NULL
)
SELECT channel_title, channel_id, daily_views_grow, description, thumbnail_url
FROM growth JOIN profiles USING (channel_id)
