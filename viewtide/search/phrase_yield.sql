-- uses: file_names, search_hits
WITH cost AS (
    SELECT phrase, count(*) AS captures, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
    FROM file_names
    WHERE is_capture
    GROUP BY phrase
),
members AS (
    SELECT phrase, count(*) OVER (PARTITION BY channel_id) AS phrases
    FROM (SELECT DISTINCT phrase, channel_id FROM search_hits)
)
SELECT phrase, captures, body_bytes, count(phrases) AS channels, count(*) FILTER (phrases = 1) AS exclusive_channels
FROM cost LEFT JOIN members USING (phrase)
GROUP BY ALL
