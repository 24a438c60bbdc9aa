-- uses: distinct_videos
WITH gaps AS (
    SELECT channel_id, published_at,
           (epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY channel_id ORDER BY published_at))
               / 86400e6 AS gap
    FROM distinct_videos
    WHERE published_at IS NOT NULL
)
SELECT channel_id, count(*) AS videos, min(published_at) AS first_upload, max(published_at) AS last_upload,
       avg(gap) AS mean_gap_days, median(gap) AS median_gap_days, max(gap) AS longest_gap_days
FROM gaps
GROUP BY channel_id
