WITH days AS (
    SELECT channel_id, video_id, date_read, max(title) AS title, max(view_count) AS views
    FROM video_history
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT channel_id, video_id, lag(date_read) OVER dates AS previous_date, date_read,
       lag(title) OVER dates AS old_title, title AS new_title,
       (lag(views) OVER dates - lag(views, 2) OVER dates) / (previous_date - lag(date_read, 2) OVER dates)
           AS daily_views_before,
       (lead(views) OVER dates - views) / (lead(date_read) OVER dates - date_read) AS daily_views_after
FROM days
WINDOW dates AS (PARTITION BY channel_id, video_id ORDER BY date_read)
QUALIFY old_title <> new_title
