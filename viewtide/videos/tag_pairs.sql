-- uses: video_tags
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS with_tag FROM video_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, count(DISTINCT channel_id) AS channels,
       count(*) * (SELECT count(DISTINCT (channel_id, video_id)) FROM video_tags) / (a.with_tag * b.with_tag) AS lift
FROM counted AS a JOIN counted AS b USING (channel_id, video_id)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.with_tag, b.with_tag
HAVING count(*) >= 5
