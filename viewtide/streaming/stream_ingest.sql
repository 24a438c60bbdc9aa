-- uses: flatten_search, flatten_channels, flatten_videos
SELECT kind, date_read, channel_id, count(*) AS row_count, max(view_count) AS max_view_count
FROM (
    SELECT DISTINCT 'search' AS kind, * FROM flatten_search
    UNION ALL BY NAME SELECT DISTINCT 'channels' AS kind, * FROM flatten_channels
    UNION ALL BY NAME SELECT DISTINCT 'videos' AS kind, * FROM flatten_videos
)
GROUP BY ALL
