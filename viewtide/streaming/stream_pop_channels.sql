-- uses: newest_readings, current_titles
SELECT channel_id, channel_title, date_read, view_count, subscriber_count, video_count,
       round(view_count / nullif(video_count, 0)) AS view_count_per_video
FROM newest_readings JOIN current_titles USING (channel_id)
