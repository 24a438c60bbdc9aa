-- A channel's highest view count on each date that has one.
SELECT channel_id, date_read, max(view_count) AS view_count
FROM channel_history
WHERE view_count IS NOT NULL
GROUP BY ALL
