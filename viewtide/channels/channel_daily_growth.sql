-- uses: channel_views
WITH steps AS (
    SELECT *, (date_read - lag(date_read) OVER dates)::INTEGER AS elapsed,
           view_count - lag(view_count) OVER dates AS gained
    FROM channel_views
    WINDOW dates AS (PARTITION BY channel_id ORDER BY date_read)
)
SELECT channel_id, date_read, view_count, elapsed AS days_since_previous, gained / elapsed AS daily_views_grow,
       (SELECT sum(gained) / sum(elapsed) FROM steps AS recent
        WHERE recent.channel_id = steps.channel_id
          AND recent.date_read BETWEEN steps.date_read - 6 AND steps.date_read) AS mean_grow_7d
FROM steps
