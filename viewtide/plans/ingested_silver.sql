-- What silver holds per kind and date once every sound capture is ingested on top of the history, repeats kept.
-- uses: flatten_search, flatten_channels, flatten_videos
WITH silver AS (
    SELECT 'search' AS kind, * FROM search_history
    UNION ALL BY NAME SELECT 'search' AS kind, * FROM (FROM flatten_search EXCEPT FROM search_history)
    UNION ALL BY NAME SELECT 'channels' AS kind, * FROM channel_history
    UNION ALL BY NAME SELECT 'channels' AS kind, * FROM (FROM flatten_channels EXCEPT FROM channel_history)
    UNION ALL BY NAME SELECT 'videos' AS kind, * FROM video_history
    UNION ALL BY NAME SELECT 'videos' AS kind, * FROM (FROM flatten_videos EXCEPT FROM video_history)
)
SELECT kind, date_read, count(*) AS row_count, count(DISTINCT channel_id) AS channels,
       coalesce(sum(view_count), 0)::DECIMAL(38, 0) AS view_sum,
       coalesce(sum(strlen(description)), 0)::BIGINT AS description_bytes
FROM silver
GROUP BY ALL
