-- uses: channel_views
WITH calendar AS (
    SELECT channel_id, unnest(generate_series(min(date_read), max(date_read), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM channel_views
    GROUP BY channel_id
)
SELECT calendar.channel_id, calendar_date,
       calendar_date = earlier.date_read AS observed,
       (calendar_date - earlier.date_read)::INTEGER AS days_since_reading,
       earlier.view_count AS views_carried,
       earlier.view_count + if(observed, 0, (later.view_count - earlier.view_count)
           / (later.date_read - earlier.date_read) * days_since_reading) AS views_interpolated
FROM calendar
ASOF JOIN channel_views AS earlier ON calendar.channel_id = earlier.channel_id AND calendar_date >= earlier.date_read
ASOF JOIN channel_views AS later ON calendar.channel_id = later.channel_id AND calendar_date <= later.date_read
