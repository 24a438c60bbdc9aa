-- uses: search_profiles
WITH latest AS (
    SELECT DISTINCT channel_id, video_count, view_count, subscriber_count, topic_categories, topic_ids
    FROM channel_history
    QUALIFY date_read = max(date_read) OVER (PARTITION BY channel_id)
)
SELECT channel_title, channel_id, video_count, view_count,
       round(view_count / nullif(video_count, 0)) AS view_count_per_video,
       subscriber_count, description, thumbnail_url
FROM latest JOIN search_profiles USING (channel_id)
