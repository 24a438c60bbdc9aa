WITH snapshots AS (
    SELECT channel_id, date_read, video_id, max(title) AS title FROM video_history GROUP BY ALL
),
steps AS (
    SELECT channel_id, date_read, lag(date_read) OVER (PARTITION BY channel_id ORDER BY date_read) AS previous_date
    FROM (SELECT DISTINCT channel_id, date_read FROM video_history)
    QUALIFY previous_date IS NOT NULL
),
earlier AS (
    SELECT steps.*, video_id, title AS old_title, true AS was_there
    FROM steps JOIN snapshots ON snapshots.channel_id = steps.channel_id AND snapshots.date_read = previous_date
),
later AS (
    SELECT steps.*, video_id, title AS new_title, true AS is_there
    FROM steps JOIN snapshots USING (channel_id, date_read)
)
SELECT channel_id, date_read, video_id,
       CASE WHEN was_there IS NULL THEN 'appeared' WHEN is_there IS NULL THEN 'vanished' ELSE 'retitled' END
           AS change_type,
       previous_date, old_title, new_title
FROM earlier FULL JOIN later USING (channel_id, date_read, previous_date, video_id)
WHERE was_there IS NULL OR is_there IS NULL OR old_title <> new_title
