WITH seen AS (
    SELECT date_read, channel_id, coalesce(s, 0) AS s, coalesce(c, 0) AS c, coalesce(v, 0) AS v
    FROM (SELECT date_read, channel_id, count(*) AS s FROM search_history GROUP BY ALL)
    FULL JOIN (SELECT date_read, channel_id, count(*) AS c FROM channel_history GROUP BY ALL)
        USING (date_read, channel_id)
    FULL JOIN (SELECT date_read, channel_id, count(*) AS v FROM video_history GROUP BY ALL)
        USING (date_read, channel_id)
),
calendar AS (
    SELECT unnest(generate_series(min(date_read), max(date_read), INTERVAL 1 DAY))::DATE AS date_read FROM seen
)
SELECT date_read,
       count(*) FILTER (s > 0) AS searched,
       count(*) FILTER (c > 0) AS measured,
       count(*) FILTER (v > 0) AS with_videos,
       count(*) FILTER (s > 0 AND c = 0) AS search_only,
       count(*) FILTER (c > 0 AND s = 0) AS stats_only,
       count(*) FILTER (v > 0 AND c = 0) AS video_orphans,
       count(*) FILTER (s > 1) AS repeated_profiles,
       count(*) FILTER (c > 1) AS repeated_readings
FROM calendar LEFT JOIN seen USING (date_read)
GROUP BY date_read
