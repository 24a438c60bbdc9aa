-- uses: row_origins
SELECT kind, date_read, count(*) AS missing_rows, count(DISTINCT channel_id) AS channels
FROM row_origins
WHERE NOT is_stored
GROUP BY ALL
