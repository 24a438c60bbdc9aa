-- uses: video_tags
WITH sets AS (
    SELECT channel_id, tag, count(*) OVER (PARTITION BY channel_id) AS size
    FROM (SELECT DISTINCT channel_id, tag FROM video_tags)
    QUALIFY size >= 5
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets AS a JOIN sets AS b USING (tag)
WHERE a.channel_id < b.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING jaccard >= 0.5
