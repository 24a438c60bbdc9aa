-- uses: video_tags
SELECT tag, count(*) AS videos, (SELECT count(DISTINCT (channel_id, video_id)) FROM video_tags) AS tagged_videos
FROM video_tags
GROUP BY tag
HAVING 100 * count(*) >= (SELECT count(DISTINCT (channel_id, video_id)) FROM video_tags)
