-- uses: video_items
SELECT * FROM video_history
UNION
SELECT * EXCLUDE (wins_day, default_audio_language) FROM video_items WHERE wins_day
