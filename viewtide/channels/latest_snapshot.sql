SELECT channel_id, date_read, hidden_subscriber_count, subscriber_count, video_count, view_count,
       related_playlists.uploads AS uploads_playlist,
       (max(date_read) OVER () - date_read)::INTEGER AS days_stale
FROM channel_history
QUALIFY date_read = max(date_read) OVER (PARTITION BY channel_id)
