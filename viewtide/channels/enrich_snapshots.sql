SELECT DISTINCT channel_id, channel_history.date_read, subscriber_count, video_count, view_count, topic_categories,
       topic_ids, channel_title, description, publish_time, published_at, thumbnail_url
FROM channel_history JOIN search_history USING (channel_id)
