-- uses: row_origins
SELECT kind, date_read,
       sum(in_history)::BIGINT AS rows_before,
       sum(in_winners)::BIGINT AS items_read,
       count(*) AS rows_after,
       count(DISTINCT channel_id) AS channels
FROM row_origins
WHERE is_stored OR in_winners > 0
GROUP BY ALL
