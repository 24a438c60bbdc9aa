WITH weeks AS (
    SELECT DISTINCT channel_id, date_trunc('week', date_read)::DATE AS monday,
           min(monday) OVER (PARTITION BY channel_id) AS cohort_week
    FROM search_history
),
grid AS (
    SELECT cohort_week,
           unnest(generate_series(cohort_week, (SELECT max(monday) FROM weeks), INTERVAL 7 DAYS))::DATE AS monday
    FROM (SELECT DISTINCT cohort_week FROM weeks)
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(channel_id) AS channels,
       channels / max(channels) OVER (PARTITION BY cohort_week) AS retained_share,
       cohort_week = min(cohort_week) OVER () AS opening_cohort,
       sum(channels) OVER (PARTITION BY monday) > 0 AS captured
FROM grid LEFT JOIN weeks USING (cohort_week, monday)
GROUP BY cohort_week, monday
