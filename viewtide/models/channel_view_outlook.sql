-- uses: channel_daily_growth
WITH recent AS (
    SELECT *
    FROM channel_daily_growth
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY date_read DESC) <= 14
),
trends AS (
    SELECT channel_id, max(date_read) AS last_date, arg_max(view_count, date_read) AS last_views,
           coalesce(median(daily_views_grow), 0) AS trend
    FROM recent
    GROUP BY channel_id
),
days AS (
    SELECT *, (SELECT max(date_read) FROM recent) + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date FROM trends
)
SELECT channel_id, forecast_date, last_views, last_views + trend * (forecast_date - last_date) AS predicted_views
FROM days
