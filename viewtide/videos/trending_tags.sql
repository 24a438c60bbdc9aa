-- uses: video_tags
WITH ages AS (
    SELECT channel_id, video_id, max(max(date_read)) OVER () - timezone('UTC', min(published_at))::DATE AS age
    FROM video_history
    GROUP BY channel_id, video_id
),
tagged AS (FROM ages SEMI JOIN video_tags USING (channel_id, video_id) WHERE age BETWEEN 0 AND 55)
SELECT tag, count(*) FILTER (age < 28) AS recent_videos, count(*) FILTER (age >= 28) AS earlier_videos,
       recent_videos / (SELECT nullif(count(*), 0) FROM tagged WHERE age < 28) AS recent_share,
       earlier_videos / (SELECT nullif(count(*), 0) FROM tagged WHERE age >= 28) AS earlier_share,
       recent_videos / (SELECT nullif(count(*), 0) FROM tagged WHERE age < 28)
           - earlier_videos / (SELECT nullif(count(*), 0) FROM tagged WHERE age >= 28) AS share_change
FROM tagged JOIN video_tags USING (channel_id, video_id)
GROUP BY tag
