WITH reached AS (
    SELECT DISTINCT date_read, channel_id, related_playlists.uploads AS playlist_id
    FROM search_history JOIN channel_history USING (date_read, channel_id)
),
listed AS (
    SELECT date_read, channel_id, playlist_id, content_details.video_id AS video_id, count(*) AS listings
    FROM reached JOIN playlist_items USING (date_read, playlist_id)
    WHERE content_details.video_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM video_history AS reading
    WHERE reading.video_id = listed.video_id AND reading.date_read = listed.date_read) AS fetched
FROM listed
