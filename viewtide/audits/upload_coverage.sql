-- uses: distinct_videos
WITH days AS (
    SELECT channel_id, date_read, max(video_count) AS video_count
    FROM channel_history
    WHERE video_count IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT channel_id, min(date_read) AS first_date, max(date_read) AS last_date,
           arg_max(video_count, date_read) - arg_min(video_count, date_read) AS counted_uploads
    FROM days
    GROUP BY channel_id
)
SELECT spans.*,
       count(*) FILTER (published_utc::DATE > first_date AND published_utc::DATE <= last_date) AS captured_uploads,
       counted_uploads - captured_uploads AS missed_uploads
FROM spans LEFT JOIN distinct_videos USING (channel_id)
GROUP BY spans.channel_id, first_date, last_date, counted_uploads
