WITH present AS (
    SELECT DISTINCT channel_id, date_read,
           dense_rank() OVER (ORDER BY date_read) - dense_rank() OVER (PARTITION BY channel_id ORDER BY date_read)
               AS days_missed
    FROM search_history
)
SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY days_missed)::INTEGER AS spell_no,
       min(date_read) AS first_date, max(date_read) AS last_date, count(*) AS days_present,
       max(date_read) = (SELECT max(date_read) FROM search_history) AS ongoing
FROM present
GROUP BY channel_id, days_missed
