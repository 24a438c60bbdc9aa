-- uses: distinct_videos
WITH rated AS (
    SELECT *, view_count / nullif(median(view_count::DOUBLE) OVER (PARTITION BY channel_id), 0) AS relative_views
    FROM distinct_videos
    WHERE published_at IS NOT NULL AND view_count IS NOT NULL
)
SELECT isodow(published_utc)::INTEGER AS weekday_no, hour(published_utc)::INTEGER AS hour_no,
       count(*) AS videos, count(DISTINCT channel_id) AS channels, median(relative_views) AS median_relative_views
FROM rated
GROUP BY ALL
