-- uses: distinct_videos
WITH units AS (
    SELECT channel_id, video_id,
           regexp_extract(duration, '^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$',
                          ['d', 'h', 'm', 's']) AS unit
    FROM video_history
),
lengths AS (
    SELECT channel_id, video_id,
           max(concat('0', unit.d)::DOUBLE * 86400 + concat('0', unit.h)::DOUBLE * 3600
               + concat('0', unit.m)::DOUBLE * 60 + concat('0', unit.s)::DOUBLE) AS length
    FROM units
    GROUP BY ALL
),
banded AS (
    SELECT *, CASE WHEN length = 0 THEN 'unknown' WHEN length <= 60 THEN 'short'
                   WHEN length <= 1200 THEN 'medium' ELSE 'long' END AS band
    FROM distinct_videos JOIN lengths USING (channel_id, video_id)
)
SELECT category_id, coalesce(band, 'all') AS length_band, count(*) AS videos,
       coalesce(sum(view_count), 0)::BIGINT AS views,
       sum(like_count) FILTER (view_count IS NOT NULL)
           / nullif(sum(view_count) FILTER (like_count IS NOT NULL), 0) AS like_rate,
       sum(comment_count) FILTER (view_count IS NOT NULL)
           / nullif(sum(view_count) FILTER (comment_count IS NOT NULL), 0) AS comment_rate
FROM banded
GROUP BY GROUPING SETS ((category_id, band), (category_id))
