-- uses: pop_channels, growing_channels, uploads_month, uploads_week
SELECT gold_table, channel_id, channel_title, description, thumbnail_url, video_count, view_count,
       view_count_per_video, subscriber_count, daily_views_grow, year_published, month_published, week_published, videos
FROM (
    SELECT 'pop_channels' AS gold_table, * FROM pop_channels
    UNION ALL BY NAME SELECT 'growing_channels' AS gold_table, * FROM growing_channels
    UNION ALL BY NAME SELECT 'uploads_month' AS gold_table, * FROM uploads_month
    UNION ALL BY NAME SELECT 'uploads_week' AS gold_table, * FROM uploads_week
)
