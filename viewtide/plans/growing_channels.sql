-- uses: growing_channels_snapshot, search_profiles
SELECT channel_title, channel_id, daily_views_grow, description, thumbnail_url
FROM growing_channels_snapshot JOIN search_profiles USING (channel_id)
ORDER BY daily_views_grow DESC NULLS LAST
