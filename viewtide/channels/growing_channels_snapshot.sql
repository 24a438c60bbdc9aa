WITH days AS (
    SELECT channel_id, date_read, max(view_count) AS view_count,
           row_number() OVER (PARTITION BY channel_id ORDER BY date_read DESC) AS age
    FROM channel_history
    GROUP BY channel_id, date_read
)
SELECT channel_id, later.date_read, later.view_count,
       earlier.date_read AS previous_date, earlier.view_count AS previous_view_count,
       (later.view_count - earlier.view_count) / (later.date_read - earlier.date_read) AS daily_views_grow
FROM (SELECT * FROM days WHERE age = 1) AS later
LEFT JOIN (SELECT * FROM days WHERE age = 2) AS earlier USING (channel_id)
