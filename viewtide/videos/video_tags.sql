-- Each video's distinct tags, trimmed and lower-cased.
SELECT DISTINCT channel_id, video_id, lower(trim(raw, ' ')) AS tag
FROM (SELECT channel_id, video_id, unnest(tags) AS raw FROM video_history)
WHERE trim(raw, ' ') <> ''
