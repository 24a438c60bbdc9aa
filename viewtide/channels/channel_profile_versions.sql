WITH days AS (
    SELECT channel_id, date_read, channel_title, description, thumbnail_url,
           [channel_title, description, thumbnail_url] AS profile
    FROM search_history
    QUALIFY 1 = row_number() OVER (
        PARTITION BY channel_id, date_read
        ORDER BY channel_title DESC NULLS LAST, description DESC NULLS LAST, thumbnail_url DESC NULLS LAST)
),
marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY channel_id ORDER BY date_read) AS starts
    FROM days
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY channel_id ORDER BY date_read)::INTEGER AS version_no FROM marked
)
SELECT channel_id, version_no, channel_title, description, thumbnail_url,
       min(date_read) AS valid_from,
       lead(min(date_read)) OVER (PARTITION BY channel_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS days_seen
FROM numbered
GROUP BY channel_id, version_no, channel_title, description, thumbnail_url
