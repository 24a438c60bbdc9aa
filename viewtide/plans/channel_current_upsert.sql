-- uses: channel_items
WITH readings AS (
    SELECT *, true AS is_stored FROM channel_history
    UNION ALL BY NAME SELECT *, false AS is_stored FROM channel_items WHERE channel_id IS NOT NULL
)
SELECT channel_id, date_read, view_count, subscriber_count, video_count,
       CASE WHEN is_stored THEN 'unchanged'
            WHEN bool_or(is_stored) OVER (PARTITION BY channel_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY channel_id
    ORDER BY date_read DESC, view_count DESC NULLS LAST, subscriber_count DESC NULLS LAST,
             video_count DESC NULLS LAST, is_stored DESC)
