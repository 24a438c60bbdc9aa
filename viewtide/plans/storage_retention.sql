WITH cutoffs AS (
    SELECT max(date_read) - unnest([7, 0]) AS cutoff_date
    FROM (
        SELECT date_read FROM search_history
        UNION ALL SELECT date_read FROM channel_history
        UNION ALL SELECT date_read FROM video_history
    )
    HAVING count(*) > 0
),
profiles AS (
    SELECT DISTINCT cutoff_date, channel_id, channel_title, description, publish_time, published_at, thumbnail_url
    FROM search_history JOIN cutoffs ON date_read <= cutoff_date
),
latest AS (
    SELECT DISTINCT cutoff_date, channel_id, video_count, view_count, subscriber_count, topic_categories, topic_ids
    FROM channel_history JOIN cutoffs ON date_read <= cutoff_date
    QUALIFY date_read = max(date_read) OVER (PARTITION BY cutoff_date, channel_id)
),
videos AS (
    SELECT *, timezone('UTC', published_at) AS utc FROM video_history JOIN cutoffs ON date_read <= cutoff_date
),
contents AS (
    SELECT 'pop_channels' AS table_name, cutoff_date, channel_id
    FROM profiles JOIN latest USING (cutoff_date, channel_id)
    UNION ALL SELECT 'growing_channels', cutoff_date, channel_id
    FROM profiles SEMI JOIN latest USING (cutoff_date, channel_id)
    UNION ALL SELECT 'uploads_month', cutoff_date, channel_id
    FROM videos GROUP BY cutoff_date, channel_id, channel_title, year(utc), month(utc)
    UNION ALL SELECT 'uploads_week', cutoff_date, channel_id
    FROM videos GROUP BY cutoff_date, channel_id, channel_title, year(utc), week(utc)
    UNION ALL SELECT 'video_catalog', cutoff_date, channel_id FROM videos GROUP BY cutoff_date, channel_id, video_id
),
releases AS (
    SELECT cutoff_date,
           unnest(['pop_channels', 'growing_channels', 'uploads_month', 'uploads_week', 'video_catalog']) AS table_name
    FROM cutoffs
)
SELECT cutoff_date, table_name, count(channel_id) AS table_rows, count(DISTINCT channel_id) AS channels,
       if(table_name = 'video_catalog', 0, table_rows) AS csv_rows, table_rows + csv_rows AS stored_rows
FROM releases LEFT JOIN contents USING (cutoff_date, table_name)
GROUP BY cutoff_date, table_name
