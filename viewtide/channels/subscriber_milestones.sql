WITH days AS (
    SELECT channel_id, date_read, max(subscriber_count) AS subscribers,
           lag(date_read) OVER (PARTITION BY channel_id ORDER BY date_read) AS day_before
    FROM channel_history
    WHERE subscriber_count IS NOT NULL
    GROUP BY channel_id, date_read
)
SELECT channel_id, milestone, day_before AS previous_date, date_read, subscribers AS subscriber_count
FROM days JOIN (SELECT rpad('1', unnest(range(3, 20))::INTEGER, '0')::BIGINT AS milestone) ON subscribers >= milestone
QUALIFY date_read = min(date_read) OVER (PARTITION BY channel_id, milestone) AND day_before IS NOT NULL
