-- uses: video_items
SELECT date_read, default_audio_language, count(*) AS row_count, count(DISTINCT video_id) AS videos
FROM (SELECT * FROM video_history UNION BY NAME SELECT * EXCLUDE (wins_day) FROM video_items WHERE wins_day)
GROUP BY ALL
