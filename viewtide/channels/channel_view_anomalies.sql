-- uses: channel_daily_growth
WITH rated AS (
    SELECT *, median(daily_views_grow) OVER (PARTITION BY channel_id) AS median_grow FROM channel_daily_growth
)
SELECT channel_id, date_read, if(daily_views_grow < 0, 'drop', 'spike') AS anomaly, daily_views_grow, median_grow
FROM rated
WHERE daily_views_grow < 0 OR (median_grow > 0 AND daily_views_grow > 8 * median_grow)
