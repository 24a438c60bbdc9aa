-- Every distinct silver row, stored or captured, with how often each origin holds it.
-- uses: search_items, channel_items, video_items, folder_watermarks
WITH all_rows AS (
    SELECT 'search' AS kind, * FROM search_history
    UNION ALL BY NAME SELECT 'search' AS kind, * FROM search_items
    UNION ALL BY NAME SELECT 'channels' AS kind, * FROM channel_history
    UNION ALL BY NAME SELECT 'channels' AS kind, * FROM channel_items
    UNION ALL BY NAME SELECT 'videos' AS kind, * FROM video_history
    UNION ALL BY NAME SELECT 'videos' AS kind, * EXCLUDE (default_audio_language) FROM video_items
),
distinct_rows AS (
    SELECT * EXCLUDE (wins_day), count(*) FILTER (wins_day IS NULL) AS in_history,
           count(*) FILTER (wins_day) AS in_winners
    FROM all_rows
    GROUP BY ALL
)
SELECT kind, date_read, channel_id, in_history, in_history > 0 AS is_stored, in_winners,
       date_read > watermark AS after_watermark
FROM distinct_rows JOIN folder_watermarks ON folder = kind
