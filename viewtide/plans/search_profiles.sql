-- The distinct profiles that searches showed of each channel.
SELECT DISTINCT channel_id, channel_title, description, publish_time, published_at, thumbnail_url FROM search_history
