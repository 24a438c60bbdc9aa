-- uses: distinct_videos
WITH weeks AS (
    SELECT channel_id, isoyear(published_utc)::INTEGER AS iso_year, week(published_utc)::INTEGER AS iso_week,
           date_trunc('week', published_utc)::DATE AS week_start, count(*) AS videos
    FROM distinct_videos
    WHERE published_at IS NOT NULL
    GROUP BY ALL
),
streak_starts AS (
    SELECT channel_id, week_start AS first_week
    FROM weeks
    QUALIFY lag(week_start) OVER (PARTITION BY channel_id ORDER BY week_start) IS DISTINCT FROM week_start - 7
)
SELECT weeks.*, ((week_start - first_week) // 7 + 1)::INTEGER AS streak_weeks
FROM weeks ASOF JOIN streak_starts ON weeks.channel_id = streak_starts.channel_id AND week_start >= first_week
