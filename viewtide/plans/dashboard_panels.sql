-- uses: pop_channels, growing_channels, uploads_month, uploads_week
WITH figures AS (
    SELECT 'most_viewed' AS panel, channel_id, max(view_count)::DOUBLE AS value FROM pop_channels GROUP BY channel_id
    UNION ALL SELECT 'most_subscribed', channel_id, max(subscriber_count) FROM pop_channels GROUP BY channel_id
    UNION ALL SELECT 'most_views_per_video', channel_id, max(view_count_per_video) FROM pop_channels GROUP BY channel_id
    UNION ALL SELECT 'fastest_growing', channel_id, max(daily_views_grow) FROM growing_channels GROUP BY channel_id
    UNION ALL SELECT 'most_video_readings', channel_id, sum(videos) FROM uploads_month GROUP BY channel_id
),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY panel ORDER BY value DESC, channel_id)::INTEGER AS position
    FROM figures
    WHERE value IS NOT NULL
    QUALIFY position <= 10
),
titles AS (
    SELECT channel_id, first(channel_title ORDER BY date_read DESC, channel_title DESC) AS label
    FROM search_history
    WHERE channel_title IS NOT NULL
    GROUP BY channel_id
),
periods AS (
    SELECT 'video_readings_by_month' AS panel, channel_id,
           printf('%04d-%02d', year_published, month_published) AS label, videos
    FROM uploads_month
    UNION ALL SELECT 'video_readings_by_week', channel_id, printf('%04d-W%02d', year_published, week_published), videos
    FROM uploads_week
),
series AS (
    SELECT * FROM periods WHERE channel_id IN (SELECT channel_id FROM leaders WHERE panel = 'most_video_readings')
    UNION ALL SELECT * REPLACE (NULL AS channel_id) FROM periods
)
SELECT panel, position, channel_id, label, value FROM leaders LEFT JOIN titles USING (channel_id)
UNION ALL
SELECT panel, row_number() OVER (PARTITION BY panel, channel_id ORDER BY label)::INTEGER, channel_id, label,
       sum(videos)::DOUBLE
FROM series
WHERE label IS NOT NULL
GROUP BY panel, channel_id, label
