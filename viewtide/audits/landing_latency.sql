-- uses: file_names
SELECT folder, date_read, count(*) AS captures, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour,
       count(*) FILTER (delay BETWEEN 3601 AND 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS later, max(delay) AS longest_seconds
FROM (SELECT *, (floor(epoch(landed_at)) - epoch(captured_at))::BIGINT AS delay FROM file_names WHERE is_capture)
GROUP BY ALL
