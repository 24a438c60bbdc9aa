-- uses: row_origins
SELECT kind, date_read,
       sum(in_history)::BIGINT AS rows_before,
       count(*) FILTER (NOT is_stored) AS rows_added,
       rows_before + rows_added AS rows_after
FROM row_origins
WHERE is_stored OR NOT after_watermark
GROUP BY ALL
