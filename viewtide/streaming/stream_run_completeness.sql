-- uses: judged_files
SELECT phrase, date_read,
       min(landed_at) FILTER (is_sound AND folder = 'search') AS search_at,
       min(landed_at) FILTER (is_sound AND folder = 'channels') AS channels_at,
       min(landed_at) FILTER (is_sound AND folder = 'videos') AS videos_at,
       count(*) FILTER (NOT is_sound) AS damaged_files,
       count(DISTINCT folder) FILTER (is_sound) = 3 AS complete,
       CASE WHEN complete THEN greatest(search_at, channels_at, videos_at) END AS ready_at
FROM judged_files
WHERE is_capture
GROUP BY phrase, date_read
