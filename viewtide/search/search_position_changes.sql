-- uses: sound_captures, search_hits
WITH steps AS (
    SELECT phrase, date_read, file_name,
           lag(date_read) OVER days AS previous_date, lag(file_name) OVER days AS previous_file
    FROM sound_captures
    WHERE folder = 'search' AND wins_day
    WINDOW days AS (PARTITION BY phrase ORDER BY date_read)
    QUALIFY previous_date IS NOT NULL
),
earlier AS (
    SELECT steps.phrase, date_read, channel_id, previous_date, search_position AS position_before
    FROM steps JOIN search_hits ON search_hits.file_name = previous_file
),
later AS (
    SELECT steps.phrase, date_read, channel_id, previous_date, search_position AS position_now
    FROM steps JOIN search_hits USING (file_name)
)
SELECT *, CASE WHEN position_before IS NULL THEN 'entered' WHEN position_now IS NULL THEN 'left'
               WHEN position_now < position_before THEN 'up' WHEN position_now > position_before THEN 'down'
               ELSE 'same' END AS movement
FROM earlier FULL JOIN later USING (phrase, date_read, channel_id, previous_date)
