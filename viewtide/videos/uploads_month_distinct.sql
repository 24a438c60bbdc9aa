-- uses: distinct_videos
WITH months AS (
    SELECT channel_id, year(published_utc)::INTEGER AS year_published, month(published_utc)::INTEGER AS month_published,
           count(*) AS videos
    FROM distinct_videos
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(videos) OVER (PARTITION BY channel_id ORDER BY year_published, month_published)::BIGINT AS videos_to_date
FROM months
