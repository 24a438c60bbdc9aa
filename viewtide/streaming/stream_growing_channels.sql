-- uses: flatten_channels
WITH days AS (
    SELECT channel_id, date_read, max(view_count) AS view_count
    FROM flatten_channels
    WHERE channel_id IS NOT NULL AND view_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(date_read) OVER dates AS previous_date, lag(view_count) OVER dates AS previous_view_count,
       (view_count - previous_view_count) / (date_read - previous_date) AS daily_views_grow
FROM days
WINDOW dates AS (PARTITION BY channel_id ORDER BY date_read)
QUALIFY lead(date_read) OVER dates IS NULL
