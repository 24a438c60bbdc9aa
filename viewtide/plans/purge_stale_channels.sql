-- A channel's gold rows depend on its own silver rows only, so those of the others stay what they were.
-- uses: silver_to_gold
WITH channels AS (
    SELECT channel_id, max(date_read) AS last_read, max(last_read) OVER () - last_read > 30 AS purged,
           count(*) AS history_rows
    FROM (
        SELECT channel_id, date_read FROM search_history
        UNION ALL SELECT channel_id, date_read FROM channel_history
        UNION ALL SELECT channel_id, date_read FROM video_history
    )
    GROUP BY channel_id
)
SELECT channel_id, last_read, purged, if(purged, history_rows, 0) AS rows_removed,
       if(purged, 0, history_rows) AS silver_rows, if(purged, 0, coalesce(published, 0)) AS gold_rows
FROM channels LEFT JOIN (SELECT channel_id, count(*) AS published FROM silver_to_gold GROUP BY ALL) USING (channel_id)
