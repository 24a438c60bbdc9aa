-- uses: distinct_videos, channel_views
WITH published AS (
    SELECT channel_id, video_id, published_utc::DATE AS publish_date
    FROM distinct_videos AS video
    WHERE published_utc::DATE + 6 <= (SELECT max(date_read) FROM channel_views WHERE channel_id = video.channel_id)
)
SELECT published.*,
       eve.view_count - earlier.view_count AS gain_before,
       later.view_count - eve.view_count AS gain_after,
       gain_after - gain_before AS lift
FROM published
ASOF JOIN channel_views AS earlier
  ON published.channel_id = earlier.channel_id AND publish_date - 8 >= earlier.date_read
ASOF JOIN channel_views AS eve
  ON published.channel_id = eve.channel_id AND publish_date - 1 >= eve.date_read
ASOF JOIN channel_views AS later
  ON published.channel_id = later.channel_id AND publish_date + 6 >= later.date_read
