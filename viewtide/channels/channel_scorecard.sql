-- uses: growing_channels_snapshot, current_titles, distinct_videos
WITH standing AS (
    SELECT channel_id, date_read, growth.view_count, max(subscriber_count) AS subscriber_count,
           max(video_count) AS video_count, daily_views_grow
    FROM growing_channels_snapshot AS growth JOIN channel_history USING (channel_id, date_read)
    GROUP BY ALL
)
SELECT channel_id, channel_title, date_read, standing.view_count, subscriber_count, video_count, daily_views_grow,
       count(video_id) AS videos_seen,
       max(published_at) AS last_upload,
       count(*) FILTER (published_utc::DATE BETWEEN date_read - 29 AND date_read) AS uploads_30d
FROM standing LEFT JOIN current_titles USING (channel_id) LEFT JOIN distinct_videos USING (channel_id)
GROUP BY ALL
