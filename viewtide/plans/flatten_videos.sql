-- uses: video_items
SELECT * EXCLUDE (wins_day, default_audio_language) FROM video_items
